"""Scoring document quality from word vectors made by random indexing.

Every word owns a sparse random index vector. A word's vector is the sum of the
index vectors of its neighbours, collected over the whole corpus. Words share a
fixed number of slots, so the table has the same size for any corpus. Each word
enters twice: by its letters, and by its shape (kinds of characters at both ends,
length), which also covers words never seen before. A document is the mean of its
word vectors; a small network turns that into a probability, and a temperature
fitted on held-back labels calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.tables import staged
from lodgestar.llm.text import utf8_texts, with_text_columns

SLOTS = 1 << 13
SHAPES = 1 << 10
SIZE = 32
REACH = 2
PARTS = 16
BLOCK_BYTES = 1 << 21

SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
# Kinds of bytes: lower case and letters beyond ASCII, upper case, digit, sentence mark, other mark.
KIND = np.full(256, 4)
KIND[list(b"abcdefghijklmnopqrstuvwxyz'") + list(range(128, 256))] = 0
KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
KIND[list(b"0123456789")] = 2
KIND[list(b".,;:?-")] = 3


# An odd number and its inverse modulo 2**64.
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _known_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number modulo 2**64, kept for texts of common sizes."""
    size = 2 * BLOCK_BYTES
    return _known_powers(base, size)[:count] if count <= size else _known_powers.__wrapped__(base, count)


def index_vectors() -> np.ndarray:
    """Two entries of +1 or -1 for every slot: (slot, place of the entry, its sign)."""
    rng = np.random.default_rng(11)
    places = rng.permuted(np.tile(np.arange(SIZE), (SLOTS + SHAPES, 1)), axis=1)[:, :2]
    return np.stack([places, rng.choice([-1, 1], places.shape)], axis=2)


def word_slots(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, letter slots and shape slots of the words in a text of bytes.

    The letter slot is a hash of the whole word: the sum of its bytes times powers of
    a fixed number that begin anew with every word.
    """
    edges = np.diff(np.concatenate([[True], SPACE[text], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    mixed = np.zeros(0, dtype=np.uint64)
    if len(starts):
        # Powers are taken along the text and divided by that of the word's start.
        worth = np.where(SPACE[text], 0, text.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(text))
        mixed = np.add.reduceat(worth, starts) * _powers(INVERSE, len(text))[starts]
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    kinds = [KIND[text[place]] for place in (starts, np.minimum(starts + 1, ends - 1),
                                             np.maximum(ends - 2, starts), ends - 1)]
    shape = kinds[0] + 5 * (kinds[1] + 5 * (kinds[2] + 5 * kinds[3]))
    return starts, (mixed % np.uint64(SLOTS)).astype(np.int64), SLOTS + shape


def text_blocks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts joined by spaces, some megabytes at a time: first text, bytes, starts of the texts."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text) + 1
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            bounds = np.cumsum([0] + [len(t) + 1 for t in held[:-1]])
            yield first, np.frombuffer(b" ".join(held) + b" ", dtype=np.uint8), bounds
            first, held, size = i + 1, [], 0


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vector table of a corpus; its size does not depend on the corpus."""
    index, rows = index_vectors(), SLOTS + SHAPES

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(rows * SIZE)
        for batch in batches:
            for _, text, _ in text_blocks(utf8_texts(batch.column(0))):
                _, letters, shapes = word_slots(text)
                for away in range(1, REACH + 1):
                    for word, near in ((letters[away:], letters[:-away]), (letters[:-away], letters[away:]),
                                       (shapes[away:], letters[:-away]), (shapes[:-away], letters[away:])):
                        for entry in range(2):
                            table += np.bincount(word * SIZE + index[near, entry, 0],
                                                 weights=index[near, entry, 1], minlength=len(table))
        parts = np.array_split(table, PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()),
                                          pa.array([p.astype("<f4").tobytes() for p in parts])],
                                         names=["part", "sums"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(sums, "<f4").astype(np.float64) for sums in frame["sums"])
        return pd.DataFrame({"part": frame["part"].iloc[:1], "sums": [total.astype("<f4").tobytes()]})

    schema = "part int, sums binary"
    parts = docs.select("text").mapInArrow(gather, schema).groupBy("part").applyInPandas(add, schema)
    found = {row.part: np.frombuffer(row.sums, "<f4") for row in parts.collect()}
    table = (np.concatenate([found[i] for i in range(PARTS)]) if found else np.zeros(rows * SIZE))
    table = table.reshape(rows, SIZE).astype(np.float32)
    lengths = np.linalg.norm(table, axis=1, keepdims=True)
    return np.divide(table, lengths, out=np.zeros_like(table), where=lengths > 0)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, by letters and by shape, and its length in words (log)."""
    out = np.zeros((len(texts), 2 * SIZE + 1), dtype=np.float32)
    for first, text, bounds in text_blocks(texts):
        starts, letters, shapes = word_slots(text)
        edges = np.searchsorted(starts, np.append(bounds, len(text)))
        counts = np.diff(edges)
        filled = np.flatnonzero(counts)
        if len(filled):
            for at, slots in ((0, letters), (SIZE, shapes)):
                sums = np.add.reduceat(vectors[slots], edges[filled], axis=0)
                out[first + filled, at:at + SIZE] = sums / counts[filled, None]
            out[first + filled, -1] = np.log1p(counts[filled]) / 10
    return out


class Network:
    """Two layers and a temperature, trained by Adam on the logistic loss."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 3000):
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        self.temperature = 1.0
        held = np.arange(len(labels)) % 5 == 0
        x, y = self._scaled(features[~held]), labels[~held].astype(float)
        rng = np.random.default_rng(5)
        shapes = ((x.shape[1], hidden), (hidden,), (hidden,), (1,))
        self.weights = [rng.normal(0, 1 / np.sqrt(s[0]), s) if i % 2 == 0 else np.zeros(s)
                        for i, s in enumerate(shapes)]
        first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(y), min(256, len(y)))
            w1, b1, w2, _ = self.weights
            inner = np.maximum(x[pick] @ w1 + b1, 0)
            error = (self._chance(inner @ w2 + self.weights[3]) - y[pick]) / len(pick)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [x[pick].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2,
                      error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 0.01 * (1 - step / (steps + 1))
                self.weights[i] = self.weights[i] - rate * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if held.any() and len(set(labels[held])) > 1:
            logits, truth = self.logits(features[held]), labels[held]
            options = np.geomspace(0.25, 8, 60)
            losses = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in options]
            self.temperature = float(options[int(np.argmin(losses))])

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8)

    @staticmethod
    def _chance(logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(self._scaled(features) @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self._chance(self.logits(features) / self.temperature)


def score_documents(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """Append ``score``, the chance that a document is of good quality.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1; others
    are left out). The network is fitted on at most ``training_rows`` labelled
    documents, picked by a hash of their ids; word vectors come from all documents.
    Null and empty texts get the score of a text without words. Without labels of
    both kinds every score is 0.5.
    """
    vectors = word_vectors(docs)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    features = staged(with_text_columns(
        docs.select("doc_id", "text"), "text", "features array<float>",
        lambda texts: [pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32()))], keep_text=False),
        "document-vectors")
    rows = (features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
            .select("features", "quality").toPandas())
    network = None
    if rows["quality"].nunique() == 2:
        network = Network(np.stack(rows["features"]), rows["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide = batch.column(1).flatten().to_numpy().reshape(len(batch), 2 * SIZE + 1)
            scores = network.scores(wide.astype(float)) if network else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return features.mapInArrow(score, "doc_id bigint, score double")
