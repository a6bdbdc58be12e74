"""Finding stretches of words that repeat with a fixed period, and collapsing them.

The last two periods of a run form a square whose halves are followed by different
words. The suffixes that begin with these halves agree in exactly one period, so
they lie in the LCP interval of that depth, in different children. The suffixes of
the smaller child are enough to find every such pair: each looks up where the
suffixes one depth to its right and to its left rank. Squares are then rotated to
the left as far as the words allow, and equal stretches merge into one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.text import with_text_columns

# Texts are searched together until they hold this many words, and suffixes looked up so many at a time.
WORDS_AT_ONCE = 100_000
LOOKUPS_AT_ONCE = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def ranked_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array, symbols shared with the suffix before, and ranks of all blocks.

    ``ranks[k]`` holds equal numbers where blocks of 2**k symbols are equal. Every
    text in ``symbols`` must end in a symbol that occurs once, so that no suffix
    agrees with another beyond its text. When the block length doubles, only
    suffixes that still share their rank are sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    opens = np.ones(len(symbols), dtype=bool)
    opens[1:] = symbols[order[1:]] != symbols[order[:-1]]
    first = np.flatnonzero(opens)
    rank = np.empty(len(symbols), dtype=np.int32)
    rank[order] = np.repeat(first, np.diff(first, append=len(symbols)))
    ranks, parted = [rank], np.zeros(len(symbols), dtype=np.int8)
    tied = np.flatnonzero(~(opens & np.append(opens[1:], True)))
    while len(tied):
        ahead = rank[order[tied] + (1 << (len(ranks) - 1))]
        keys = (rank[order[tied]].astype(np.int64) << 32) | ahead
        moved = np.argsort(keys, kind="stable")
        keys, order[tied] = keys[moved], order[tied[moved]]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        split = tied[new & ~opens[tied]]
        opens[split], parted[split] = True, len(ranks)
        starts = np.flatnonzero(new)
        rank = rank.copy()
        rank[order[tied]] = np.repeat(tied[starts], np.diff(starts, append=len(tied)))
        ranks.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
    shared = np.zeros(len(symbols), dtype=np.int64)
    for level in range(len(ranks) - 1, 0, -1):
        shared[parted == level] = 1 << (level - 1)
        more = np.flatnonzero(parted > level)
        alike = (ranks[level - 1][order[more - 1] + shared[more]]
                 == ranks[level - 1][order[more] + shared[more]])
        shared[more[alike]] += 1 << (level - 1)
    return order, shared, ranks


def child_bounds(shared: np.ndarray) -> np.ndarray:
    """Rows (begin, boundary, end, depth): two neighbouring children of an LCP interval.

    One child, or several together, fills the ranks from begin to boundary, the next
    child those from boundary to end. Every two suffixes that share ``depth`` symbols
    and no more are parted by exactly one row.
    """
    rows, begins, bounds, depths = [], [], [], []
    inner = np.flatnonzero(shared)
    previous = -1
    for at, depth in zip(inner.tolist(), shared[inner].tolist()):
        if at != previous + 1:
            rows += [(b, k, previous + 1, d) for b, k, d in zip(begins, bounds, depths)]
            begins, bounds, depths = [], [], []
        begin = at - 1
        while depths and depths[-1] >= depth:
            begin = begins.pop()
            rows.append((begin, bounds.pop(), at, depths.pop()))
        if depths:
            begin = bounds[-1]
        begins.append(begin)
        bounds.append(at)
        depths.append(depth)
        previous = at
    rows += [(b, k, previous + 1, d) for b, k, d in zip(begins, bounds, depths)]
    return np.array(rows, dtype=np.int64).reshape(-1, 4)


def branching_squares(order: np.ndarray, place: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose halves are followed by different symbols."""
    begin, boundary, end, depth = bounds.T
    left_smaller = boundary - begin <= end - boundary
    low, high = np.where(left_smaller, begin, boundary), np.where(left_smaller, boundary, end)
    other_low, other_high = np.where(left_smaller, boundary, begin), np.where(left_smaller, end, boundary)
    total = np.cumsum(high - low)
    starts, periods = [], []
    at = 0
    while at < len(total):
        until = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + LOOKUPS_AT_ONCE)))
        sizes = (high - low)[at:until]
        row = np.repeat(np.arange(at, at + len(sizes)), sizes)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        suffix, period = order[low[row] + inside], depth[row]
        for first, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            rank = place[np.maximum(partner, 0)]
            found = (partner >= 0) & (rank >= other_low[row]) & (rank < other_high[row])
            starts.append(first[found])
            periods.append(period[found])
        at = until
    return (np.concatenate(starts), np.concatenate(periods)) if starts else (total, total)


def maximal_runs(symbols: np.ndarray, min_periods: int, min_words: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period."""
    order, shared, ranks = ranked_suffixes(symbols)
    start, period = branching_squares(order, ranks[-1], child_bounds(shared))
    end = start + 2 * period
    for level in range(len(ranks) - 1, -1, -1):
        earlier = start - (1 << level)
        block = ranks[level]
        alike = (earlier >= 0) & (block[np.maximum(earlier, 0)] == block[np.maximum(earlier, 0) + period])
        start = np.where(alike, earlier, start)
    long = end - start >= np.maximum(min_words, min_periods * period)
    start, end, period = start[long], end[long], period[long]
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    least = np.ones(len(start), dtype=bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], axis=1)[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]], min_periods: int, min_words: int):
    """For each text its runs and which of its words stay."""
    known: defaultdict[bytes, int] = defaultdict(count(1).__next__)
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    numbers = np.zeros(ends[-1], dtype=np.int64)
    is_word = np.ones(len(numbers), dtype=bool)
    is_word[ends - 1] = False
    numbers[is_word] = np.fromiter((known[word] for words in texts for word in words), np.int64, int(sizes.sum()))
    symbols = numbers + np.repeat(np.arange(len(texts)) * (len(known) + 1), sizes + 1)
    runs = maximal_runs(symbols, min_periods, min_words)
    start, length, period = runs.T
    change = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    stays = np.cumsum(change[:-1]) == 0
    firsts = ends - sizes - 1
    of_text = np.searchsorted(runs[:, 0], np.append(firsts, ends[-1])).tolist()
    for i, (first, size) in enumerate(zip(firsts.tolist(), sizes.tolist())):
        own = runs[of_text[i]:of_text[i + 1]]
        yield own - [first, 0, 0], stays[first:first + size]


def _batches(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(text.split())
        size += len(held[-1])
        if size >= WORDS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame, text: str = "text", min_periods: int = 4, min_words: int = 6) -> DataFrame:
    """Append runs and collapsed_text to every document.

    ``runs`` lists (start, length, period) in words, by start and period: the longest
    possible stretches in which words one period apart are equal, with at least
    ``min_periods`` periods and ``min_words`` words; the period is the smallest one.
    ``collapsed_text`` holds the words joined by one space, without those that only
    repeat the first period of a run. Words are what white space (ASCII) separates.
    Null and empty texts have no runs and an empty ``collapsed_text``. Rows are
    treated one by one, so repeated rows give repeated results; an added column
    replaces one of the same name.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    def compute(texts):
        offsets, found, collapsed = [0], [], []
        for group in _batches(texts):
            for words, (runs, stays) in zip(group, _searched(group, min_periods, min_words)):
                found.append(runs)
                offsets.append(offsets[-1] + len(runs))
                collapsed.append(b" ".join(compress(words, stays.tolist()) if len(runs) else words))
        columns = np.concatenate(found).T if found else np.zeros((3, 0), dtype=np.int64)
        runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    return with_text_columns(docs.drop("runs", "collapsed_text"), text,
                             "runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                             "collapsed_text string", compute, keep_text=False)


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document: its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the shorter period.
    Without runs its columns are null. Digests are SHA-256 in hexadecimal.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS less, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
