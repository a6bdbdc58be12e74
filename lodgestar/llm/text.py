"""Adding columns computed from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty.

    ``bytes.split()`` and ``bytes.lower()`` touch ASCII only, so words are the
    runs free of space, tab, line feed, vertical tab, form feed and carriage
    return, and only A-Z are lower-cased.
    """
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def with_text_columns(df: DataFrame, text: str, added: str | StructType,
                      compute: Callable[[list[bytes]], list], keep_text: bool = True) -> DataFrame:
    """Append the columns that ``compute`` returns for each batch of texts.

    ``compute`` gets the texts as UTF-8 bytes and returns one sequence per added
    column. Rows keep their order and number.
    """
    fields = StructType.fromDDL(added) if isinstance(added, str) else added
    kept = [f for f in df.schema.fields if keep_text or f.name != text]
    schema = StructType(kept + fields.fields)
    position = df.columns.index(text)
    carried = [df.columns.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [column if isinstance(column, pa.Array) else pa.array(column)
                   for column in compute(utf8_texts(batch.column(position)))]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in carried] + new,
                                             names=schema.names)

    return df.mapInArrow(run, schema)
