import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from lodgestar.llm.importance import highest_values, resampled, word_runs


def plain_features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, share, longest, min_words):
    """The definition, one document after the other."""
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000
    source = Counter(bucket(f) for _, text in rows for f in plain_features(text, longest)[1])
    wanted = Counter(bucket(f) for text in target for f in plain_features(text, longest)[1])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    found = []
    for doc_id, text in rows:
        n_words, features = plain_features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
                 for b in map(bucket, features)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((doc_id, n_words, len(features), weight, score))
    able = sorted((r for r in found if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[:len(able) * share // 100], 1)}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in found}


@pytest.mark.parametrize("longest,share,min_words", [(1, 10, 20), (2, 55, 1)])
def test_draw_equals_the_definition(spark, documents, odd_texts, sf0001, longest, share, min_words):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows += [(10**9 + i, t) for i, t in enumerate([*odd_texts, "Ünï-Code_x\x7fy 9\x00Z"])]
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    docs = documents(rows).selectExpr("*", "1 AS rank", "'x' AS weight")
    found = resampled(docs, target, share, longest=longest, min_words=min_words).collect()
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in found} == \
        plain_draw(rows, [r.text for r in target.collect()], share, longest, min_words)


def test_words_are_split_at_ascii_marks():
    text = "".join(map(chr, range(1, 260))) + " A-b_c9 É"
    assert [f.decode() for f in word_runs(text.encode(), 2)[1]] == plain_features(text, 2)[1]


@pytest.mark.parametrize("values", [[5], [1, 1, 1, 9], list(range(-40, 400, 7)) * 2, [-2**62, 2**62, 0, 0]])
def test_bisection_counts_exactly(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v bigint")
    ordered = sorted(values, reverse=True)
    for wanted in sorted({1, 2 if len(values) > 1 else 1, len(values) // 2 or 1, len(values)}):
        cutoff = ordered[wanted - 1]
        assert highest_values(frame, "v", wanted) == (cutoff, sum(v > cutoff for v in values))


def test_ties_null_ids_and_repeated_rows(spark, documents):
    long = "one two three " * 10
    rows = [(None, long)] * 2 + [(4, long)] * 3 + [(i, None) for i in range(20, 24)]
    found = resampled(documents(rows), documents([]), 100).collect()
    assert len(found) == len(rows)
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5]
    assert all(r.rank is None for r in found if r.doc_id and r.doc_id >= 20)


def test_empty_table(documents):
    assert resampled(documents([]), documents([(1, "target text")]), 10).collect() == []
