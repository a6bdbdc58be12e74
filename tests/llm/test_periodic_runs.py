import random

import numpy as np
import pytest

from lodgestar.llm.periodic_runs import collapse_runs, maximal_runs, run_summary


def plain_runs(words, min_periods=4, min_words=6):
    """All runs by trying every period, the smallest first."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(min_words, min_periods * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_words(rng):
    """Random words over a tiny alphabet, with nested and neighbouring repeats."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
        part = (part * rng.randint(1, 7))[:rng.randint(1, 60)]
        words += part * rng.choice([1, 1, 4])
    return words


@pytest.mark.parametrize("min_periods", [2, 4])
def test_runs_equal_those_found_by_trying_all_periods(min_periods):
    rng = random.Random(min_periods)
    for _ in range(400):
        words = made_up_words(rng)
        symbols = np.array([ord(w) for w in words] + [0])
        assert [tuple(r) for r in maximal_runs(symbols, min_periods, 6).tolist()] == \
            plain_runs(words, min_periods)


def test_documents_keep_their_own_runs(spark, documents, odd_texts):
    rng = random.Random(3)
    texts = [" ".join(made_up_words(rng)) for _ in range(300)] + odd_texts + ["a " * 70_000, "a b  a\tb a\nb a b"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, texts[6])]
    docs = documents(rows).selectExpr("*", "1 AS runs", "doc_id AS start")
    found = collapse_runs(docs).coalesce(1)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "start", "runs", "collapsed_text"]
    found = found.collect()
    assert len(found) == len(rows)
    texts_of = dict(rows)
    for row in found:
        words = (texts_of[row.doc_id] or "").split(" ") if row.doc_id is not None else texts[6].split(" ")
        words = [w for word in words for w in word.replace("\t", "\n").split("\n") if w]
        runs = [(0, 70_000, 1)] if len(words) == 70_000 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == plain_collapse(words, runs)


def test_summary_names_the_longest_run(spark, documents):
    rows = [(1, "x a a a a a a y b b b b b b"), (2, "no run here"), (3, None), (4, "a b a b a b a b a")]
    found = {r.doc_id: r for r in run_summary(collapse_runs(documents(rows))).collect()}
    assert found[1][1:6] == (2, 1, 6, 1, 6000)
    assert found[2][1:6] == found[3][1:6] == (0, None, None, None, None)
    assert found[4][1:6] == (1, 0, 9, 2, 4500)
    assert found[3].collapsed_sha256 == found[3].runs_sha256 == \
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(documents):
    assert run_summary(collapse_runs(documents([]))).collect() == []
