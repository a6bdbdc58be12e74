"""Reading folders of CSV files in which every file names its own columns.

Files are quoted the usual way: a value in double quotes may hold commas, line
breaks and doubled quotes. The column order may differ from file to file.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A header must end within so many bytes of its file.
HEADER_BYTES = 1 << 16
MALFORMED = "malformed_record"


def _first_bytes(spark: SparkSession, path: str) -> bytes:
    """The start of a file in any store that Spark reaches, unpacked if it is compressed."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    file = hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        return bytes((codec.createInputStream(stream) if codec else stream).readNBytes(HEADER_BYTES))
    finally:
        stream.close()


def header_names(start: bytes) -> tuple[str, ...]:
    """The column names in the first record of a file; none for an empty file.

    The last name keeps the carriage return of a line that ends in one and a line feed.
    """
    text = start.decode("utf-8-sig", errors="replace")
    lines = csv.reader(io.StringIO(text, newline="\n"))
    names = tuple(next(lines, ()))
    if names and text.split("\n")[lines.line_num - 1].endswith("\r"):
        names = (*names[:-1], names[-1] + "\r")
    if len(start) == HEADER_BYTES and "\n" not in text:
        raise ValueError(f"no header line within the first {HEADER_BYTES} bytes")
    if len(set(names)) < len(names):
        raise ValueError(f"a header names a column twice: {', '.join(names)}")
    return names


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under a path, grouped by the column order that they name.

    Only the names of the files and the first bytes of each reach the driver.
    """
    files = sorted(row.path for row in spark.read.format("binaryFile").load(path).select("path").collect())
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda file: header_names(_first_bytes(spark, file)), files))
    groups = defaultdict(list)
    for names, file in zip(headers, files):
        if names:
            groups[names].append(file)
    return dict(groups)


def read_csv_files(spark: SparkSession, path: str, null_marker: str | None = None,
                   lines_in_values: bool = True) -> DataFrame:
    """All records under a path as text columns, by name, and ``malformed_record``.

    Columns that only some files have are null for the others. ``malformed_record``
    holds the text of a record with more or fewer values than its header, else null.
    Empty values are null; in files that mark nulls with ``null_marker`` a quoted ''
    stays ''. A file whose values may hold line breaks is read by one task; without
    ``lines_in_values`` large files are split. Line breaks within values stay as they
    are; only where lines end in a carriage return and a line feed, a carriage return
    at the end of the last value counts as part of the line end.
    """
    reader = (spark.read.option("header", True).option("multiLine", lines_in_values)
              .option("lineSep", "\n").option("quote", '"').option("escape", '"').option("columnNameOfCorruptRecord", MALFORMED))
    if null_marker is not None:
        reader = reader.option("nullValue", null_marker)
    parts = []
    for names, files in sorted(files_by_header(spark, path).items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in (*names, MALFORMED)])
        plain = [re.sub(r"([\\{}\[\]*?])", r"\\\1", file) for file in files]
        records = reader.schema(schema).csv(plain)
        if names[-1].endswith("\r"):
            last = F.col(f"`{names[-1]}`")
            last = F.when(last != "\r", F.nullif(F.regexp_replace(last, "\r\\z", ""), F.lit(null_marker or "")))
            records = (records.withColumn(names[-1], last)
                       .withColumnRenamed(names[-1], names[-1][:-1]))
        parts.append(records)
    empty = spark.createDataFrame([], T.StructType([T.StructField(MALFORMED, T.StringType())]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else empty
