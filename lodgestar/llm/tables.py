"""Reading the corpus tables and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.session import new_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then plan from a plain scan, and a lost executor costs a reread
    instead of the whole computation.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; nulls are allowed in every column."""
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in columns]
    return F.xxhash64(*parts)


def with_new_text(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Documents from a ``doc`` struct and a column that replaces their text.

    ``n_chars``, if it is one of the ``columns``, is set to the new length.
    """
    replaced = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return rows.select([replaced.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns])
