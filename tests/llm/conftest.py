import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                        StructField("lang", StringType()), StructField("source", StringType()),
                        StructField("n_chars", LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, lang[, source]]) rows."""
    def build(rows):
        full = []
        for row in rows:
            doc_id, text, lang, source = (*row, "en", "web")[:4] if len(row) < 4 else row
            full.append((doc_id, text, lang, source, None if text is None else len(text)))
        return spark.createDataFrame(full, DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, mixed scripts and very long."""
    return [None, "", " \n\t ", "word", "word", "A a A a", "é" * 50, "x y z\u0085w",
            "one two three four five six seven eight nine ten " * 400, "line\nline\n\nline", "\n\n"]
