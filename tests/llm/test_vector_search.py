import math

import numpy as np
import pytest

from lodgestar.llm.vector_search import nearest_vectors, whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def plain_search(rows, k):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows.items()}
    found = {}
    for q, a in whole.items():
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)
            found[q] = [(i, -s) for s, i in scores[:k]]
    return found


@pytest.mark.parametrize("shard_rows,count", [(16_384, 400), (60, 400), (16_384, 4), (16_384, 1)])
def test_results_equal_brute_force(spark, shard_rows, count):
    rng = np.random.default_rng(count)
    rows = {i: rng.normal(0, 0.2, 16).tolist() for i in range(count)}
    rows |= {i: rows[0] for i in range(20, 60) if i < count}
    if count > 100:
        rows |= {70: [0.5] * 7, 71: [], 72: [0.0] * 16, 75: [9000.0] * 16}
    odd = [(1000, None, ""), (1005, [None, 1.0], ""), (1010, [float("nan")], ""), (1015, [float("inf")], ""),
           (None, [1.0], "")]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows.items()] + odd, SCHEMA)
    vectors = whole_vectors(frame)
    found = {}
    for row in nearest_vectors(vectors.where("vec_id % 5 = 0"), vectors, 5, shard_rows, 50).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    expected = {q: [(r, i, s) for r, (i, s) in enumerate(hits, 1)] for q, hits in plain_search(rows, 5).items() if hits}
    assert {q: sorted(hits) for q, hits in found.items()} == expected


def test_empty_table(spark):
    vectors = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest_vectors(vectors, vectors).collect() == []
