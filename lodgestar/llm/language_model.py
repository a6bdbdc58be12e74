"""Scoring texts with a language model learned from the corpus.

A small causal self-attention model (see ``attention``) learns subword ids. Its
training texts are split into shards, each of which is learned in one of several
rounds: it improves the common weights on its own, and the results of a round are
averaged. The model so sees every training text once. All texts are then read
in overlapping windows that score each token once. Word counts of the whole
training corpus give a simpler score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import attention
from lodgestar.llm.tables import staged
from lodgestar.llm.text import utf8_texts
from lodgestar.llm.tokens import word_encoder

# Falling learning rates; each round goes over its own part of the training texts.
ROUNDS = ((0.025, 0.018), (0.018, 0.011), (0.011, 0.005), (0.005, 0.0005))
SHARD_TEXTS = 250
# Words at least this frequent, of which there can be no more than this many, are
# looked up in memory.
COMMON = 1 << 20
HELD_WORDS = 1 << 21
HELD_TOKENS = 1 << 17
# No word is empty, so this stands for the end of a text.
END_WORD = xxhash.xxh64_intdigest(b"")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of a text's words and of its end."""
    hashes = chain(map(xxhash.xxh64_intdigest, words), (END_WORD,))
    return np.fromiter(hashes, dtype=np.uint64, count=len(words) + 1).view(np.int64)


def subwords(words: list[bytes], tokenizer: str) -> np.ndarray:
    """Vocabulary ids of a text's words, each with a space in front, and of its end."""
    encoder = word_encoder(tokenizer)
    ids = encoder.encode(" " + b" ".join(words).decode()) if words else b""
    return np.append(np.frombuffer(ids, "<u4").astype(np.int64), encoder.end)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in a corpus: word (its hash), n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                held.append(word_hashes(text.lower().split()))
                size += len(held[-1])
                if size > HELD_WORDS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _pack(weights: dict[str, np.ndarray]) -> bytes:
    return np.concatenate([weights[name].ravel() for name in attention.SHAPES]).astype("<f4").tobytes()


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    flat, weights, at = np.frombuffer(data, "<f4"), {}, 0
    for name, shape in attention.SHAPES.items():
        size = int(np.prod(shape))
        weights[name], at = flat[at:at + size].reshape(shape).copy(), at + size
    return weights


def _centred(logs: np.ndarray) -> np.ndarray:
    return (logs - logs.mean(axis=-1, keepdims=True)).astype(np.float32)


class Model:
    """The network's weights and how vocabulary ids map to its outputs.

    The most frequent ids have an output each; all others share the last one and
    split its probability by their frequency.
    """

    def __init__(self, frequencies: np.ndarray):
        order = np.argsort(-frequencies, kind="stable")
        own = attention.VOCABULARY - 1
        self.output = np.full(len(frequencies), own)
        self.output[order[:own]] = np.arange(own)
        share = frequencies + 1.0
        self.log_share = np.zeros(len(frequencies))
        self.log_share[order[own:]] = np.log(share[order[own:]] / share[order[own:]].sum())
        self.weights = attention.new_weights()
        # The network begins with the frequencies of the whole corpus and learns what context adds.
        counts = np.bincount(self.output, weights=share, minlength=attention.VOCABULARY)
        counts = np.maximum(counts, 1).reshape(attention.CLASSES, attention.MEMBERS)
        self.weights["class_bias"] = _centred(np.log(counts.sum(axis=1)))
        self.weights["member_bias"] = _centred(np.log(counts))

    def log10_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text, given its vocabulary ids."""
        ids, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
        chances = attention.score(self.weights, self.output[ids], lengths) + self.log_share[ids]
        return np.add.reduceat(chances, np.cumsum(lengths) - lengths) / np.log(10)


def training_shards(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All texts as vocabulary ids, in shards of about 250 texts: round, lengths, ids.

    Documents are dealt out by doc_id and text, so copies of a text spread over all
    shards. A shard is one row, which later steps read without another shuffle.
    """
    shards = docs.select("text").count() // SHARD_TEXTS + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [subwords(text.lower().split(), tokenizer).astype("<u4").tobytes() for text in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["shard", "ids"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        held = sorted(rows["ids"])
        return pd.DataFrame({"round": rows["shard"].iloc[:1] % len(ROUNDS), "lengths": [[len(ids) // 4 for ids in held]],
                             "ids": [b"".join(held)]})

    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "text")
    return (dealt.mapInArrow(encode, "shard bigint, ids binary").repartition(min(shards, 8 + shards // 16), "shard")
            .groupBy("shard").applyInPandas(join, "round int, lengths array<int>, ids binary"))


def train_model(docs: DataFrame, tokenizer: str) -> Model:
    """Learn from all documents, shard by shard."""
    texts = staged(training_shards(docs, tokenizer), "training-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0):
                ids, n = np.unique(np.frombuffer(shard.as_py(), "<u4"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(n)], names=["id", "n"])

    frequencies = np.zeros(word_encoder(tokenizer).end + 1)
    for row in texts.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():
        frequencies[row[0]] = row[1]
    model, shards = Model(frequencies), texts.count()
    for number, rates in enumerate(ROUNDS):
        weights, output = _pack(model.weights), model.output

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lengths, ids in zip(*batch.columns):
                    lengths, ids = np.array(lengths.as_py()), np.frombuffer(ids.as_py(), "<u4")
                    better = attention.train(_unpack(weights), output[ids], lengths, rates, number)
                    yield pa.RecordBatch.from_arrays([pa.array([len(lengths)]), pa.array([_pack(better)])],
                                                     names=["texts", "weights"])

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(w, "<f4") * np.float32(n) for n, w in zip(rows["texts"], rows["weights"]))
            return pd.DataFrame({"texts": [rows["texts"].sum()],
                                 "weights": [(total / rows["texts"].sum()).astype("<f4").tobytes()]})

        schema = "texts bigint, weights binary"
        improved = texts.where(F.col("round") == number).select("lengths", "ids").mapInArrow(improve, schema)
        # Averaged in groups first, so that no task gathers the weights of all shards.
        group = F.pmod(F.xxhash64("weights"), F.lit(int(shards ** 0.5) + 1))
        averaged = improved.groupBy(group).applyInPandas(average, schema)
        found = averaged.groupBy().applyInPandas(average, schema).first()
        if found:
            model.weights = _unpack(found.weights)
    return model


def score_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Score documents by a model learned from those whose ``learned`` is true.

    ``docs`` has doc_id, text and learned. Columns: doc_id, learned, n_tokens
    (words and one end), n_known (tokens that training texts hold), train_tokens,
    base_score (log10 probability by word counts, one added to each) and score
    (log10 probability by the attention model). Null texts count as empty. Words
    are told apart by 64-bit hashes.
    """
    training = docs.where("learned")
    counts = staged(word_counts(training), "word-counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") * COMMON >= train_tokens).orderBy("word").toPandas()
    words, logs = common["word"].to_numpy(np.int64), np.log10(common["n"].to_numpy(float) + 1)
    model = train_model(training, tokenizer)

    def known(hashes: np.ndarray) -> tuple[int, float, np.ndarray]:
        if not len(words):
            return 0, 0.0, hashes
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        found = words[at] == hashes
        return int(found.sum()), float(logs[at[found]].sum()), hashes[~found]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rows, texts, size = 0, [], [], 0
            everything = utf8_texts(batch.column(2))
            for i, text in enumerate(everything):
                split = text.lower().split()
                hashes = word_hashes(split)
                rows.append((len(hashes), *known(hashes)))
                texts.append(subwords(split, tokenizer))
                size += len(texts[-1])
                if size > HELD_TOKENS or i == len(everything) - 1:
                    n, held, sums, rare = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(first, len(rows)) for c in (0, 1)), pa.array(n, pa.int64()),
                         pa.array(held, pa.int64()), pa.array(sums, pa.float64()),
                         pa.array(rare, pa.list_(pa.int64())), pa.array(model.log10_scores(texts), pa.float64())],
                        names=["doc_id", "learned", "n_tokens", "common", "common_logs", "rare", "score"])
                    first, rows, texts, size = i + 1, [], [], 0

    read_texts = docs.select("doc_id", "learned", "text").mapInArrow(
        read, "doc_id bigint, learned boolean, n_tokens bigint, common bigint, common_logs double, "
              "rare array<bigint>, score double")
    scored = staged(read_texts.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    base = (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
            - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1))))
    return scored.join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
