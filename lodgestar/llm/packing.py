"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces; what is left of them
and all shorter documents are packed. Pieces are dealt by hash into shards of
bounded size, and each shard is packed by linear grouping: large lengths, sorted,
form groups of equal cardinality and count as long as the longest of their group.
That leaves few sizes, for which column generation finds how often to use each
configuration of sizes in a sequence. The actual pieces then take the places of
their group, and what remains, small pieces above all, goes where it fits best.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.tokens import word_encoder

END = 2
GROUPS = 40
SMALL = 8


def best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits a sequence, as counts per size."""
    most = capacity // int(sizes.min())
    room = np.arange(capacity + 1)
    reach = room[:, None] - sizes[None, :]
    fits = reach >= 0
    best, taken = [np.zeros(capacity + 1)], []
    for _ in range(most):
        gains = np.where(fits, best[-1][np.maximum(reach, 0)] + values, 0.0)
        pick = gains.argmax(axis=1)
        best.append(gains[room, pick])
        taken.append(pick)
    counts, left = np.zeros(len(sizes), dtype=np.int64), capacity
    for layer in range(most, 0, -1):
        if best[layer][left] <= 0:
            break
        pick = taken[layer - 1][left]
        if left < sizes[pick]:
            break
        counts[pick] += 1
        left -= int(sizes[pick])
    return float(values @ counts), counts


def solve_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, covering at most the demand.

    The linear relaxation is solved by column generation: the sizes' dual prices
    say which configuration would save most, until none saves anything. Uses are
    rounded down.
    """
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / np.diag(basis)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, counts = best_configuration(np.maximum(prices, 0.0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, counts.astype(float))
        ratios = np.full(len(sizes), np.inf)
        np.divide(uses, change, out=ratios, where=change > 1e-9)
        leaving = int(ratios.argmin())
        if not np.isfinite(ratios[leaving]):
            break
        step = ratios[leaving]
        uses = np.maximum(uses - step * change, 0.0)
        basis[:, leaving], uses[leaving] = counts, step
    return [(basis[:, i].astype(np.int64), int(uses[i] + 1e-6)) for i in range(len(sizes))
            if uses[i] >= 1 - 1e-6]


class Waiting:
    """Pieces that have no sequence yet, by length."""

    def __init__(self, lengths: np.ndarray):
        self.pieces: dict[int, list[int]] = {}
        for piece, length in enumerate(lengths.tolist()):
            self.pieces.setdefault(length, []).append(piece)
        self.lengths = sorted(self.pieces)

    def take(self, room: int) -> tuple[int, int] | None:
        """Remove and return the longest piece that fits, with its length."""
        at = bisect_right(self.lengths, room) - 1
        if at < 0:
            return None
        length = self.lengths[at]
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.lengths[at]
        return piece, length


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each length; numbers run from 0.

    In a configuration every place but the last takes a piece of its group; the
    last takes the longest piece that fits, which makes up for the rounding.
    """
    places = np.full(len(lengths), -1, dtype=np.int64)
    large = np.sort(lengths[lengths * SMALL > capacity])[::-1]
    waiting, sequences = Waiting(lengths), 0
    if len(large):
        groups = [g for g in np.array_split(large, min(GROUPS, len(large))) if len(g)]
        heads = np.array([g[0] for g in groups])
        sizes = np.unique(heads)
        demand = np.array([sum(len(g) for g in groups if g[0] == size) for size in sizes], dtype=float)
        plans = solve_configurations(sizes, demand, capacity)
        plans.sort(key=lambda plan: -int(sizes[np.flatnonzero(plan[0])].max()))
        for counts, times in plans:
            kinds = np.repeat(sizes, counts)[::-1].tolist()
            for _ in range(times):
                left = capacity
                for size in kinds[:-1]:
                    found = waiting.take(min(size, left))
                    if found:
                        places[found[0]] = sequences
                        left -= found[1]
                while left < capacity or len(kinds) == 1:
                    found = waiting.take(left)
                    if not found:
                        break
                    places[found[0]] = sequences
                    left -= found[1]
                sequences += left < capacity
    while waiting.lengths:
        left = capacity
        while found := waiting.take(left):
            places[found[0]] = sequences
            left -= found[1]
        sequences += 1
    return places


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Documents as token pieces: doc_id, piece, start, length, ids.

    ``ids`` holds little-endian unsigned 32-bit token ids, the document's last one
    being the end token. Null texts count as empty. Only documents longer than
    ``capacity`` are cut; their first piece takes what full pieces leave over.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([END], dtype="<u4").tobytes()
        for batch in batches:
            doc_ids, texts = batch.columns
            rows, at = [], 0
            for row, text in enumerate(texts):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                cuts = [0, *range(min(first, total), total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((row, piece, a, b - a, ids[4 * a:4 * b]))
                if len(rows) >= 4096 or row == len(texts) - 1:
                    source, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(pa.array(source))] + [pa.array(c, kind) for c, kind in zip(
                            columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "piece", "start", "length", "ids"])
                    rows = []

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024,
                   shard_documents: int = 5_000) -> DataFrame:
    """Every token piece with its place: token_pieces' columns, sequence_id and offset.

    Pieces of a sequence follow each other without gaps from offset 0. Shards hold
    about ``shard_documents`` documents, so a task's memory does not grow with the
    corpus.
    """
    shards = docs.select("doc_id").count() // shard_documents + 1
    shard = F.pmod(F.xxhash64("doc_id", "piece", "length", F.crc32("ids")), F.lit(shards))
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("shard", shard)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        lengths = rows["length"].to_numpy()
        places = pack_lengths(lengths, capacity)
        order = np.argsort(places, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        opens = np.r_[True, places[order][1:] != places[order][:-1]]
        offsets = np.empty(len(rows), dtype=np.int64)
        offsets[order] = starts - np.maximum.accumulate(np.where(opens, starts, 0))
        return rows.assign(sequence_id=rows["shard"] * (1 << 32) + places, offset=offsets).drop(columns="shard")

    return pieces.groupBy("shard").applyInPandas(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
              "sequence_id bigint, offset bigint")
