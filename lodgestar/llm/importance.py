"""Drawing documents that resemble a target corpus, by importance resampling.

Texts are bags of word runs hashed into a fixed number of buckets. A bucket's gain
is the logarithm of how much likelier the target is to use it, a document's weight
the mean gain of its features. Adding Gumbel noise to the weights and keeping the
highest scores draws without replacement in proportion to the weights. The cutoff
is found by bisection with exact counts, so no global sort is needed, and only
the drawn rows are sorted for their ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.tables import staged
from lodgestar.llm.text import utf8_texts, with_text_columns
from lodgestar.operators.keys import ordered_keys
from lodgestar.session import new_work_dir

# Words are made of digits, letters and everything outside ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
REMEMBERED = 1 << 20
# Thresholds that one counting job tries.
TRIED_AT_ONCE = 31


class Buckets(dict):
    """The bucket of each feature, looked up after the first time."""

    def __init__(self, n_buckets: int):
        super().__init__()
        self.n_buckets = n_buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.n_buckets
        return bucket


def word_runs(text: bytes, longest: int = 1) -> tuple[int, list[bytes]]:
    """How many words a text has, and its runs of one to ``longest`` words joined by spaces."""
    words = text.lower().translate(TO_SPACE).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(size))))
    return len(words), runs


def bucket_counts(texts: DataFrame, text: str = "text", n_buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = Buckets(n_buckets), np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            for content in utf8_texts(batch.column(0)):
                _, runs = word_runs(content, longest)
                counts += np.bincount(np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs)),
                                      minlength=n_buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(n_buckets, dtype=np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share in the target over that in the source."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(seed: int, key: Column) -> Column:
    """1000 times a Gumbel-distributed number that depends on the seed and the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored_documents(docs: DataFrame, target: DataFrame, seed: int = 2024, n_buckets: int = 10_000,
                     longest: int = 1) -> DataFrame:
    """Replace each document's text by n_words, n_features, weight and score.

    ``docs`` needs doc_id and text, ``target`` text. Null and empty texts have no
    features and weight 0. The weight is the mean gain, rounded down.
    """
    gains = bucket_gains(bucket_counts(docs, "text", n_buckets, longest),
                         bucket_counts(target, "text", n_buckets, longest))

    def compute(texts):
        buckets, columns = Buckets(n_buckets), ([], [], [])
        for text in texts:
            n_words, runs = word_runs(text, longest)
            total = int(gains[np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))].sum())
            for column, value in zip(columns, (n_words, len(runs), total // max(1, len(runs)))):
                column.append(value)
        return [pa.array(column, pa.int64()) for column in columns]

    weighed = with_text_columns(docs.drop("n_words", "n_features", "weight", "score"), "text",
                                "n_words bigint, n_features bigint, weight bigint", compute, keep_text=False)
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))


def highest_values(rows: DataFrame, value: str, wanted: int) -> tuple[int, int]:
    """The lowest value among the ``wanted`` highest, and how many rows are above it.

    Each job counts the rows above evenly spaced thresholds and keeps the one
    interval that holds the cutoff. ``wanted`` must be from 1 to the number of rows.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        steps = sorted({low + (high - low) * i // (TRIED_AT_ONCE + 1) for i in range(TRIED_AT_ONCE + 1)})
        counts = rows.agg(*[F.count(F.when(F.col(value) > step, 1)) for step in steps]).first()
        fits = next((i for i, n in enumerate(counts) if n < wanted), len(steps))
        if fits < len(steps):
            high, above = steps[fits], counts[fits]
        if fits:
            low = steps[fits - 1] + 1
    return low, above


def draw_highest(scored: DataFrame, share: float, min_words: int = 20) -> DataFrame:
    """Append rank: 1, 2, 3 ... for the drawn documents by falling score, null for all others.

    Of the documents with at least ``min_words`` words the given percentage is drawn,
    rounded down; ties go to the smaller doc_id, a null one counts as the largest.
    Rows equal in score and doc_id are drawn or left out together, so the draw can
    exceed its size by the copies of one row. ``scored`` should be stored, because
    it is read by every counting job.
    """
    tie = F.coalesce("doc_id", F.lit(2**63 - 1))
    able = scored.where(F.col("n_words") >= min_words).select("score", (-tie).alias("early"))
    wanted = int(able.count() * share // 100)
    drawn = F.lit(False)
    if wanted:
        score, above = highest_values(able, "score", wanted)
        early, _ = highest_values(able.where(F.col("score") == score), "early", wanted - above)
        drawn = (F.col("n_words") >= min_words) & (
            (F.col("score") > score) | ((F.col("score") == score) & (-tie >= early)))
    plain = scored.drop("rank")
    ranked = ordered_keys(plain.where(drawn), "rank", [F.desc("score"), F.asc_nulls_last("doc_id")],
                          f"{new_work_dir(scored.sparkSession, 'drawn-documents')}/data")
    return ranked.unionByName(plain.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))


def resampled(docs: DataFrame, target: DataFrame, share: float, seed: int = 2024, n_buckets: int = 10_000,
              longest: int = 1, min_words: int = 20) -> DataFrame:
    """Score all documents against the target and draw ``share`` percent of them.

    Returns every row without its text, with n_words, n_features, weight, score and
    rank; join the ranked ones with the documents to get the drawn texts. Columns of
    these names are replaced. Empty tables give an empty result or an even draw.
    """
    scored = staged(scored_documents(docs, target, seed, n_buckets, longest), "document-scores")
    return draw_highest(scored, share, min_words)
