"""Nightly incremental load: only extract files never loaded before.

Each run records the files it loaded, with per-file line, fact and reject
counts, in ``_loaded_files``. That record is part of the batch and counts only
once the batch is committed, which is the last step. A rerun over the same extract
finds every file recorded and loads nothing; after a run that stopped anywhere
before its commit, the rerun takes the same batch id and rewrites all its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.plans import growing
from lodgestar.plans.facts import reject_reason
from lodgestar.sources.extract import LINE_KEY

LOADED_FILES = "_loaded_files"
STAGED = "_staged_lines"
# Extract columns that no table of the warehouse holds.
NOT_LOADED = ["extracted_at", "agent", "company"]
RESULT_SCHEMA = ("extract_file string, lines_read bigint, facts_loaded bigint, "
                 "rows_rejected bigint")


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The report of every file in a committed batch, or None before the first load."""
    return growing.read_committed(spark, root, LOADED_FILES)


def lines_of_new_files(extract: DataFrame, done: DataFrame) -> DataFrame:
    """Lines of the files that ``done`` does not name.

    Only the file names are read first. File names begin with their night, so the new
    ones lie close together, and the reader skips what lies outside their range.
    """
    recorded = done.select("extract_file").distinct()
    first, last = (extract.select("extract_file").distinct().join(recorded, "extract_file", "left_anti")
                   .agg(F.min("extract_file"), F.max("extract_file")).first())
    return (extract.where(F.col("extract_file").between(F.lit(first), F.lit(last)))
            .join(recorded, "extract_file", "left_anti"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each extract line once, with the columns that the warehouse holds.

    The lines are dealt out by their key first. Otherwise they would be sorted twice,
    where they are read too, and those of a large file do not fit into memory there.
    """
    return lines.drop(*NOT_LOADED).repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def incremental_extract_load(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Load the files of ``extract`` not recorded yet; return this run's file report."""
    done = loaded_files(spark, root)
    new = extract if done is None else lines_of_new_files(extract, done)
    last = growing.committed_batches(spark, root).agg(F.max(growing.BATCH)).first()[0]
    batch_id = (last or 0) + 1
    if new.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)
    # A re-delivered file repeats its lines exactly: read each line once. The
    # distinct lines feed a dozen branches of the load, so they are written
    # once (in this batch's partition of a staging table) and read back.
    tagged = F.lit(batch_id).cast("long")
    staged = f"{root.rstrip('/')}/{STAGED}"
    growing.write_partition(distinct_lines(new).withColumn(growing.BATCH, tagged), staged)
    lines = (spark.read.parquet(staged).where(F.col(growing.BATCH) == batch_id)
             .drop(growing.BATCH))
    growing.append_batch(spark, lines, root, batch_id)
    report = lines.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(reject_reason().isNull()).alias("facts_loaded")).withColumn(
        "rows_rejected", F.col("lines_read") - F.col("facts_loaded"))
    growing.write_partition(report.withColumn(growing.BATCH, tagged), f"{root.rstrip('/')}/{LOADED_FILES}")
    growing.commit(spark, root, batch_id)
    return (loaded_files(spark, root).where(F.col(growing.BATCH) == batch_id)
            .select("extract_file", "lines_read", "facts_loaded", "rows_rejected"))
