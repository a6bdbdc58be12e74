"""Near-duplicate documents by b-bit MinHash signatures and a multi-index Hamming join.

A signature holds the low 16 bits of 64 minimum hashes of a document's shingles, in
16 chunks of four. Of two signatures that differ in fewer than 32 values, some chunk
differs in at most one. Signatures are therefore looked up by every chunk with every
one of its values left out, which finds all pairs within the distance. Those that
meet are compared as signatures, then on their full sets of shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.components import connected_components
from lodgestar.llm.group_links import links_in_groups
from lodgestar.llm.tables import row_key, staged
from lodgestar.llm.text import with_text_columns

CHUNKS, CHUNK_VALUES = 16, 4
VALUES = CHUNKS * CHUNK_VALUES
# Two sets that share 80% of their shingles differ in 13 of 64 values on average, in more than 28 once in 500,000 cases.
MOST_DIFFERING = 28
REMEMBERED = 1 << 20
SHINGLES_AT_ONCE = 4096
MIXER = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.array([xxhash.xxh64_intdigest(bytes([i]), 7) | 1 for i in range(VALUES)], dtype=np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, known: WordHashes, size: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    A-Z are lower-cased. A text with fewer words is one shingle, one without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * MIXER + hashes[i:len(words) - size + 1 + i]
    mixed = (mixed ^ mixed >> np.uint64(32)) * MIXER
    return np.unique(mixed ^ mixed >> np.uint64(29))


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the set's minimum under each of 64 hash functions."""
    least = np.full(VALUES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[at:at + SHINGLES_AT_ONCE]
        least = np.minimum(least, (part[:, None] * FACTORS).min(axis=0))
    return (least >> np.uint64(24)).astype("<u2").tobytes()


def _chunk_keys(signature: str) -> str:
    """SQL for the lookup keys: each chunk without one of its values, and which chunk and value."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_VALUES):
            held = [CHUNK_VALUES * chunk + i for i in range(CHUNK_VALUES) if i != left_out]
            digits = ", ".join(f"substring({signature}, {2 * i + 1}, 2)" for i in held)
            keys.append(f"xxhash64({CHUNK_VALUES * chunk + left_out}, {digits})")
    return f"array({', '.join(keys)})"


def near_signatures(contents: list[bytes]):
    values = np.frombuffer(b"".join(contents), dtype="<u2").reshape(-1, VALUES)
    return lambda own, others: (values[others] != values[own]).sum(axis=1) <= MOST_DIFFERING


def similar_sets(percent: int):
    """Compares sets of shingles by the shared percentage of all their shingles."""
    def comparer(contents: list[bytes]):
        sizes = np.array([len(content) // 8 for content in contents])
        _, numbers = np.unique(np.frombuffer(b"".join(contents), dtype="<u8"), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(numbers), dtype=bool)

        def similar(own: int, others: np.ndarray) -> np.ndarray:
            held = numbers[starts[own]:starts[own] + sizes[own]]
            marked[held] = True
            shared = np.add.reduceat(marked[numbers], starts, dtype=np.int64)[others]
            marked[held] = False
            return 100 * shared >= percent * (sizes[others] + sizes[own] - shared)

        return similar
    return comparer


def signature_groups(signatures: DataFrame, most: int = 4096) -> DataFrame:
    """Groups (vertex, component) of signatures connected by distances of at most 28 values.

    ``signatures`` holds vertex (bigint) and signature. Vertices alone have no row.
    Equal lists of vertices that meet under several keys are searched once.
    """
    keyed = signatures.selectExpr("vertex", f"explode({_chunk_keys('signature')}) AS key")
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = staged(keyed.join(sizes, "key"), "shared-chunks")
    lists = (shared.where(F.col("count") <= most).groupBy("key")
             .agg(F.array_sort(F.collect_set("vertex")).alias("members")).select("members").distinct())
    met = (lists.select(F.xxhash64("members").alias("group_id"), F.explode("members").alias("vertex"))
           .unionByName(shared.where(F.col("count") > most).select(F.col("key").alias("group_id"), "vertex")))
    members = met.join(signatures.withColumnRenamed("signature", "content"), "vertex")
    return connected_components(links_in_groups(members, near_signatures, most))


def near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 80, most: int = 4096) -> DataFrame:
    """Replace each document's text by n_shingles, component_id and kept.

    Two documents are linked if they share at least ``percent`` (80 or more) of all
    shingles that either holds. ``component_id`` is the smallest doc_id reachable over
    links, ``kept`` whether it is the document's own. Null and empty texts have no
    shingles and are linked with nothing. Null ids count only where there is no other;
    repeated rows get the same result, so all of them may be kept.
    """
    if percent < 80:
        raise ValueError("the signature distance covers similarities of 80 percent or more")

    def described(texts):
        known, columns = WordHashes(), ([], [], [])
        for text in texts:
            held = shingle_set(text, known, shingle)
            for column, value in zip(columns, (len(held), xxhash.xxh64_intdigest(held.tobytes()) - 2**63,
                                               signature(held) if len(held) else None)):
                column.append(value)
        return [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())]

    def full_sets(texts):
        known = WordHashes()
        return [pa.array([shingle_set(text, known, shingle).tobytes() for text in texts], pa.binary())]

    texts = docs.select("text", row_key("doc_id", "text").alias("row_key"))
    added = ["n_shingles", "vertex", "signature", "row_key", "component_id", "kept"]
    printed = staged(with_text_columns(docs.drop(*added).withColumn("row_key", row_key("doc_id", "text")), "text",
                                       "n_shingles bigint, vertex bigint, signature binary", described,
                                       keep_text=False), "minhash-signatures")
    distinct = staged(printed.where("n_shingles > 0").groupBy("vertex").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("signature").alias("signature")),
        "distinct-sets")
    candidates = signature_groups(distinct.select("vertex", "signature"), most)
    wanted = distinct.join(candidates, "vertex").select("row_key", "vertex", F.col("component").alias("group_id"))
    members = with_text_columns(texts.join(wanted, "row_key").dropDuplicates(["row_key"])
                                .select("group_id", "vertex", "text"), "text", "content binary", full_sets,
                                keep_text=False)
    linked = connected_components(links_in_groups(members, similar_sets(percent), most))
    named = distinct.select("vertex", "first_id").join(linked, "vertex", "left") \
        .withColumn("component", F.coalesce("component", "vertex"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = printed.join(named.join(firsts, "component").select("vertex", "component_id"), "vertex", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (found.withColumn("component_id", component)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .drop("vertex", "signature", "row_key"))
