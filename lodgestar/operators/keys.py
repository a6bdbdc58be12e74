"""Dense, repeatable surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task. ``dense_keys`` deals the
rows into a fixed number of buckets by a hash of their order columns, numbers each
bucket by itself and adds the running total of the earlier buckets' sizes. The only
extra data is a table with one row per bucket. As the buckets follow from the rows
alone, the keys do not depend on how the input was split, on the number of shuffle
partitions or on what adaptive execution makes of them.

``ordered_keys`` numbers rows in their overall order instead, by ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.session import shuffle_partitions

_PID = "__key_partition"
_POS = "__key_position"


# Few enough to send their sizes to every task, enough to keep a bucket of a hundred billion rows small.
BUCKETS = 1 << 16
_BUCKET = "__key_bucket"


def _running_total(sizes: DataFrame, by: str) -> DataFrame:
    """Replace the row count ``__n`` of each part by that of all parts before it."""
    before = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select(by, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")))


def dense_keys(df: DataFrame, key: str, order_cols: list[str | Column], start: int = 0,
               stage_at: str | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Add ``key`` numbering the rows start+1 .. start+n, each once.

    The rows are evaluated twice, once to count them. With ``stage_at``, a path that
    does not exist yet, they are written there first and read back for both.
    ``counted`` may hold the same rows' order columns from a shorter way to them.
    """
    if stage_at:
        df.write.parquet(stage_at)
        df = df.sparkSession.read.schema(df.schema).parquet(stage_at)
    bucket = F.pmod(F.xxhash64(*order_cols), F.lit(BUCKETS)).alias(_BUCKET)
    dealt = df.select("*", bucket)
    sizes = (df if counted is None else counted).select(bucket).groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    position = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_cols))
    return (dealt.withColumn(_POS, position).join(_running_total(sizes, _BUCKET), _BUCKET)
            .withColumn(key, (F.lit(start) + F.col("__offset") + F.col(_POS)).cast("long"))
            .drop(_BUCKET, _POS, "__offset"))


def ordered_keys(df: DataFrame, key: str, order: list[str | Column], stage_at: str,
                 start: int = 0) -> DataFrame:
    """Add ``key`` numbering the rows start+1 .. start+n in the given order.

    The rows are dealt out by ranges of the order, so the numbers do not depend on
    the number of partitions; rows equal in all of ``order`` take neighbouring
    numbers. Ranges are cut from samples and may differ between evaluations,
    therefore the placed rows are written to ``stage_at``, a path that does not
    exist yet, and numbered from there.
    """
    spark = df.sparkSession
    placed = (df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)))
    placed.write.parquet(stage_at)
    placed = spark.read.schema(placed.schema).parquet(stage_at)
    sizes = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    return (placed.join(_running_total(sizes, _PID), _PID)
            .withColumn(key, (F.lit(start) + F.col("__offset") + F.col(_POS) + F.lit(1)).cast("long"))
            .drop(_PID, _POS, "__offset"))
