import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgestar.llm.quality_rules import (CUTOFFS, binomial_at_most, choose_cutoff, fit_cutoffs, judge,
                                         measure, measure_text)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


def test_counts_equal_the_definition(odd_texts):
    rng = np.random.default_rng(0)
    drawn = [" ".join(rng.choice(["a", "bé", "#c", "d\n", "E!"], 300, p=[.7, .1, .1, .05, .05])) for _ in range(20)]
    for text in odd_texts + drawn:
        assert measure_text((text or "").encode())[:5] == plain_counts(text)


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 10, 0.1), (3, 50, 0.02), (7, 7, 0.5), (2, 400, 0.01)]:
        expected = sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert binomial_at_most(k, n, p) == pytest.approx(expected, rel=1e-9)


def test_cutoff_needs_enough_good_documents():
    good, bad = np.zeros(len(CUTOFFS) + 1, int), np.zeros(len(CUTOFFS) + 1, int)
    good[0], bad[-1] = 50, 10
    assert choose_cutoff(good, bad, allowed=0.005, level=0.002) is None
    good[0] = 5000
    assert choose_cutoff(good, bad, allowed=0.005, level=0.002) == CUTOFFS[-1]
    good[5] = 500
    bad[3] = 1000
    assert choose_cutoff(good, bad, allowed=0.005, level=0.002) >= CUTOFFS[5 - 1]


def test_rules_drop_marked_up_junk_and_keep_prose(spark, documents, odd_texts):
    prose = [(i, f"plain words number {i} " + " ".join(f"w{i}x{k}" for k in range(30)), "en") for i in range(3000)]
    junk = [(5000 + i, " ".join(f"w{i}{k}###" for k in range(30)), "en") for i in range(60)]
    odd = [(9000 + i, t, None) for i, t in enumerate(odd_texts)]
    docs = documents(prose + junk + odd).withColumn("kept", F.lit("a column of its own"))
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(5000 + i, 0) for i in range(30)]
                                   + [(7, None), (8, 1), (None, 1)], "doc_id bigint, quality int")
    measured = measure(docs.select("doc_id", "text", F.col("lang").alias("stratum")))
    found = {r.doc_id: r for r in judge(measured, fit_cutoffs(measured, labels)).collect()}
    assert len(found) == len(prose + junk + odd)
    assert all(found[i].kept for i, *_ in prose)
    assert not any(found[i].kept for i, *_ in junk)
    assert found[9000].base_failed and found[9000].n_words == 0


def test_two_hundred_good_documents_are_enough_for_each_language(spark, documents):
    rows, labels = [], []
    for at, lang in enumerate(["en", "de", "fr", "es"]):
        for i in range(240):
            words = [f"{lang}{i}x{k}" for k in range(40)]
            if i >= 200:
                words = [w + "###" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
            rows.append((1000 * at + i, "A Title " + " ".join(words), lang))
            labels += [(1000 * at + i, int(i < 200))] if i < 220 else []
    measured = measure(documents(rows).select("doc_id", "text", F.col("lang").alias("stratum")))
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    found = judge(measured, fit_cutoffs(measured, labels)).collect()
    assert all(r.kept == (r.doc_id % 1000 < 200) for r in found)


def test_without_labels_nothing_but_the_base_rules_rejects(spark, documents):
    measured = measure(documents([(1, "###$$$ " * 5 + " ".join(f"w{i}" for i in range(40)))])
                       .select("doc_id", "text", F.col("lang").alias("stratum")))
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.kept for r in judge(measured, fit_cutoffs(measured, labels)).collect()] == [True]
