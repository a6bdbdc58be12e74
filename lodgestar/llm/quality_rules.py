"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Each rule rejects a document when a share measured on its text (symbols,
capitals, repeated words, ...) exceeds a cutoff. Cutoffs come from a fixed grid.
Per stratum, a sequence of ever stricter sets of cutoffs is laid out from documents
labelled bad and from those without a label. Documents labelled good serve as a
holdout: starting at the most lenient set, a set is certified while an exact binomial
test rejects "more than the allowed share of good documents would be lost to all its
rules together". The sequence does not depend on the good documents, so testing in its
order needs no correction; the error level is divided by the number of strata only, so
all guarantees hold together with the stated confidence. Of the certified sets the one
that best separates good from bad documents is used; a stratum with too few labels
certifies nothing and rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.tables import staged
from lodgestar.llm.text import with_text_columns

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SPACES = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = ("symbols", "capitals", "exclamations", "echoes", "repeated_words", "repeated_lines")
CUTOFFS = (0.01, 0.015, 0.02, 0.03, 0.045, 0.07, 0.1, 0.15, 0.22, 0.33, 0.5, 0.7, 0.9)

_MEASURES = ", ".join([f"{name} bigint" for name in COUNTS] + [f"{name} double" for name in RULES])


def _occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_window_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words covered by windows of ``width`` word hashes found at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    combined = np.zeros(n, dtype=np.uint64)
    for offset in range(width):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + words[offset:offset + n]
        combined ^= combined >> np.uint64(29)
    order = np.argsort(combined, kind="stable")
    ranked = combined[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(n + width, dtype=np.int64)
    change[:n] += repeated
    change[width:] -= repeated
    return int((np.cumsum(change) > 0).sum())


def measure_text(text: bytes) -> tuple:
    """The counts and rule shares of one text."""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(RULES)
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64)
    chars = len(text) - _occurrences(text, SPACES + CONTINUATION)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    symbols = _occurrences(text, SYMBOLS)
    repeat_lines = len(lines) - len(set(lines))
    repeat_words = repeated_window_words(hashes)
    return (n, chars, symbols, repeat_lines, repeat_words,
            symbols / chars, _occurrences(text, CAPITALS) / chars, text.count(b"!") / chars,
            float((hashes[1:] == hashes[:-1]).sum()) / n, repeat_words / n,
            repeat_lines / len(lines))


def measure(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Append word, symbol and repetition measures to each document.

    Null and empty texts measure zero throughout. Windows are compared by 64-bit
    hashes within one text.
    """
    def compute(texts):
        columns = list(zip(*map(measure_text, texts))) or [()] * (len(COUNTS) + len(RULES))
        return [pa.array(column, pa.int64() if i < len(COUNTS) else pa.float64())
                for i, column in enumerate(columns)]

    return with_text_columns(docs, "text", _MEASURES, compute, keep_text)


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms."""
    if k >= n:
        return 1.0
    i = np.arange(k, dtype=np.float64)
    steps = np.log((n - i) / (i + 1)) + math.log(p / (1 - p))
    logs = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum())) if top > -700 else 0.0


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, level: float, cutoffs: Sequence = CUTOFFS):
    """The best certified one of ``cutoffs``, which begin with the strictest, or None.

    ``good[i]`` and ``bad[i]`` count labelled documents that exceed exactly the
    first ``i`` cutoffs.
    """
    n_good, n_bad = int(good.sum()), int(bad.sum())
    best, gain = None, 0.0
    for i in range(len(cutoffs) - 1, -1, -1):
        lost, caught = int(good[i + 1:].sum()), int(bad[i + 1:].sum())
        if not n_good or lost > allowed * n_good or binomial_at_most(lost, n_good, allowed) > level:
            break
        value = caught / max(n_bad, 1) - lost / n_good
        if value > gain:
            best, gain = cutoffs[i], value
    return best


def stricter_sets(levels: np.ndarray, bad: np.ndarray, unlabelled: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Sets of cutoffs, the strictest first, and how many of them reject each row.

    A row of ``levels`` says how many cutoffs of the grid each rule's share exceeds;
    ``bad`` and ``unlabelled`` count the documents it stands for. Each set tightens
    one rule of the set before it until another bad document is caught: the rule that
    rejects the fewest unlabelled documents for each bad one, or else the most
    lenient one.
    """
    sets, current = [], [None] * levels.shape[1]
    kept, since = np.ones(len(levels), dtype=bool), np.full(len(levels), -1)
    while True:
        options = []
        for rule, top in enumerate(levels[kept & (bad > 0)].max(axis=0, initial=0)):
            if top:
                caught = kept & (levels[:, rule] >= top)
                options.append((unlabelled[caught].sum() / bad[caught].sum(), -top, rule))
        if not options:
            return sets[::-1], np.where(since < 0, 0, len(sets) - since)
        _, below, rule = min(options)
        caught = kept & (levels[:, rule] >= -below)
        since[caught], kept = len(sets), kept & ~caught
        current[rule] = CUTOFFS[-below - 1]
        sets.append(tuple(current))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = 0.03,
                confidence: float = 0.95) -> DataFrame:
    """Certified cutoffs per stratum: one row (stratum, <rule> double ...).

    ``measured`` needs doc_id, stratum and the rule shares, ``labels`` doc_id and
    quality (1 good, 0 bad; null labels are left out). At most
    ``false_rejections`` of the good documents of any stratum are lost to all
    rules together, with the stated confidence over all strata. A cutoff is null
    where nothing could be certified.
    """
    labelled = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    level = [sum((F.col(rule) > c).cast("int") for c in CUTOFFS).alias(rule) for rule in RULES]
    counted = (measured.where("n_words > 0").select("doc_id", "stratum", *level)
               .join(labelled, "doc_id", "left").groupBy("stratum", "quality", *RULES).count())
    counted = staged(counted, "rule-counts")
    strata = max(1, counted.where("quality is not null").select("stratum").distinct().count())

    def certify(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad, unlabelled = (np.where(chosen, rows["count"], 0) for chosen in
                                 (rows["quality"] == 1, rows["quality"] == 0, rows["quality"].isna()))
        sets, exceeded = stricter_sets(rows[list(RULES)].to_numpy(int), bad, unlabelled)
        good, bad = (np.bincount(exceeded, n, len(sets) + 1) for n in (good, bad))
        best = choose_cutoff(good, bad, false_rejections, (1 - confidence) / strata, sets)
        return pd.DataFrame([(rows["stratum"].iloc[0], *(best or [None] * len(RULES)))], columns=["stratum", *RULES])

    return (counted.groupBy("stratum").applyInPandas(
        certify, "stratum string, " + ", ".join(f"{r} double" for r in RULES)))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Append base_failed and kept.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated
    windows. ``kept``: not base_failed and within every certified cutoff of the
    document's stratum.
    """
    named = cutoffs.select(F.col("stratum").alias("_stratum"),
                           *[F.col(r).alias(f"_{r}") for r in RULES])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    beyond = F.lit(False)
    for rule in RULES:
        beyond = beyond | F.coalesce(F.col(rule) > F.col(f"_{rule}"), F.lit(False))
    return (measured.join(named, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~beyond)
            .drop(*named.columns))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns; languages are the strata.

    Texts are measured twice, for the cutoffs and for the verdict, so that no text
    has to be shuffled.
    """
    stratum = F.col("lang").alias("stratum")
    cutoffs = fit_cutoffs(measure(docs.select("doc_id", "text", stratum)), labels)
    carried = docs.select(F.struct("*").alias("doc"), "text", stratum)
    return judge(measure(carried), cutoffs).where("kept").select("doc.*")
