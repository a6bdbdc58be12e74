"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A fingerprint's 64 bits form a ring of three segments. If two fingerprints differ
in at most two bits, some segment starts a chain whose first segment agrees and
whose first two segments differ in at most one bit together. Fingerprints are
therefore looked up by one whole segment and one half of the next; only those
that meet there, and whose chain keeps within its budgets, get the full
comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.components import connected_components
from lodgestar.llm.tables import row_key, staged
from lodgestar.llm.text import with_text_columns

SEED = 42
# First bit and width of the ring's segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased. Shingles count as often as they occur; a text with fewer
    words is one shingle, one without words has fingerprint zero. A bit is set if
    more than half of the shingle hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    stops = (ends[width - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def chain_holds(a: np.ndarray, b: np.uint64, bits: int) -> np.ndarray:
    """Whether some chain of segments stays within its proportional budgets."""
    differing = a ^ b
    boxes = [np.bitwise_count(differing >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(int)
             for first, width in SEGMENTS]
    holds = np.zeros(len(a), dtype=bool)
    for start in range(len(boxes)):
        total, within = 0, np.ones(len(a), dtype=bool)
        for length in range(1, len(boxes) + 1):
            total = total + boxes[(start + length - 1) % len(boxes)]
            within &= total * len(boxes) <= length * bits
        holds |= within
    return holds


def spanning_links(fingerprints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links within ``bits`` bits that connect what can be connected, without cycles."""
    waiting, links = fingerprints.astype(np.int64).view(np.uint64), []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            own = frontier.pop()
            near = chain_holds(waiting, own, bits)
            near[near] = np.bitwise_count(waiting[near] ^ own) <= bits
            if near.any():
                found = waiting[near]
                links += [(int(own.astype(np.int64)), int(x)) for x in found.astype(np.int64)]
                frontier += list(found)
                waiting = waiting[~near]
    return links


def _ring_keys(fingerprint: str) -> str:
    """SQL for the lookup keys: a whole segment and half of the next one."""
    keys = []
    for i, (first, width) in enumerate(SEGMENTS):
        after, size = SEGMENTS[(i + 1) % len(SEGMENTS)]
        half = size // 2
        for part, (low, count) in enumerate(((after, half), (after + half, size - half))):
            whole = f"(shiftrightunsigned({fingerprint}, {first}) & {(1 << width) - 1}L)"
            piece = f"(shiftrightunsigned({fingerprint}, {low}) & {(1 << count) - 1}L)"
            keys.append(f"({2 * i + part}L << 40) | ({whole} << 12) | {piece}")
    return f"array({', '.join(keys)})"


def fingerprint_links(fingerprints: DataFrame, bits: int = 2, largest_bucket: int = 10_000) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints within ``bits`` (at most 2).

    Buckets of up to ``largest_bucket`` fingerprints are searched in one task
    each. Members of larger buckets meet at every value one bit away instead:
    two fingerprints differ in at most two bits exactly if they share such a
    value, so linking each to the smallest there loses nothing and takes 65 rows
    per fingerprint, however large the bucket.
    """
    if not 0 < bits <= 2:
        raise ValueError("the ring keys cover distances of one or two bits")
    keyed = fingerprints.selectExpr("fingerprint", f"explode({_ring_keys('fingerprint')}) AS ring_key")
    sizes = keyed.groupBy("ring_key").count().where("count > 1")
    shared = staged(keyed.join(sizes, "ring_key"), "ring-buckets")
    buckets = (shared.where(F.col("count") <= largest_bucket).groupBy("ring_key")
               .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
               .select("members").distinct())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column(0)
                     for link in spanning_links(members.values.to_numpy(), bits)]
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()),
                                              pa.array([b for _, b in links], pa.int64())],
                                             names=["src", "dst"])

    near = buckets.mapInArrow(search, "src bigint, dst bigint")
    crowded = shared.where(F.col("count") > largest_bucket).select("fingerprint").distinct()
    radius = "transform(sequence(-1, 63), i -> IF(i < 0, fingerprint, fingerprint ^ (1L << i)))"
    if bits == 1:
        radius = ("transform(sequence(0, 63), i -> fingerprint & ~(1L << i))")
    met = crowded.selectExpr("fingerprint", f"posexplode({radius}) AS (bit, middle)")
    meeting = ["middle"] if bits == 2 else ["middle", "bit"]
    least = met.groupBy(*meeting).agg(F.min("fingerprint").alias("dst"), F.count("*").alias("n"))
    far = (met.join(least.where("n > 1"), meeting)
           .select(F.col("fingerprint").alias("src"), "dst").where("src <> dst"))
    return near.unionByName(far)


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Append fingerprint, group_id and component_id to every document.

    ``fingerprint`` is a signed 64-bit SimHash, ``group_id`` the smallest
    fingerprint reachable over links of at most ``bits`` bits and ``component_id``
    the smallest doc_id in that group (null ids only count if there is no other).
    Null texts count as empty; all texts without words share fingerprint zero.
    The text itself is not returned.
    """
    def compute(texts):
        return [pa.array([simhash(text, shingle) for text in texts], pa.int64())]

    printed = staged(with_text_columns(docs, "text", "fingerprint bigint", compute, keep_text=False),
                     "fingerprints")
    distinct = staged(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), bits))
    grouped = (distinct.join(groups, F.col("fingerprint") == F.col("vertex"), "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_id")))
    ids = grouped.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    named = grouped.select("fingerprint", "group_id").join(ids, "group_id")
    return printed.join(named, "fingerprint")


def one_document_per_group(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id.

    Rows equal in doc_id and text count as one.
    """
    keyed = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("row_key"))
    found = near_duplicates(keyed.select("row_key", "doc.doc_id", "doc.text"), shingle, bits)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group_id").agg(F.min("row_key").alias("row_key")))
    return (keyed.join(kept.select("row_key"), "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select("doc.*"))
