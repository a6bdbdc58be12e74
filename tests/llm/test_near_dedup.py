import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lodgestar.llm.components import connected_components
from lodgestar.llm.near_dedup import fingerprint_links, near_duplicates, simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(vertices, linked):
    label = {v: v for v in vertices}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v
    for i, a in enumerate(vertices):
        for b in vertices[i + 1:]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {v: root(v) for v in vertices}


def test_simhash_equals_the_definition(odd_texts):
    for text in odd_texts:
        assert simhash((text or "").encode()) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("largest_bucket", [10_000, 3])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, bits, largest_bucket):
    rng = np.random.default_rng(bits)
    prints = set()
    for base in rng.integers(-2**63, 2**63, 25):
        own = int(base)
        for _ in range(rng.integers(1, 9)):
            flipped = (own % 2**64) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), False))
            prints |= {own, flipped - 2**64 if flipped >> 63 else flipped}
            own = max(prints) if rng.random() < 0.1 else own
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    found = {r.vertex: r.component
             for r in connected_components(fingerprint_links(frame, bits, largest_bucket)).collect()}
    expected = components(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= bits)
    assert {p: found.get(p, p) for p in prints} == expected


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_groups_take_the_smallest_id_and_bear_odd_rows(documents, odd_texts):
    rows = [(i + 10, t) for i, t in enumerate(odd_texts)] + [(3, "word"), (None, "word"), (3, "word")]
    docs = documents(rows).withColumn("fingerprint_note", F.lit(1))
    found = near_duplicates(docs.select("doc_id", "text")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    by_print = {}
    for row in found:
        by_print.setdefault(row.fingerprint, set()).add(row.component_id)
        if row.doc_id is not None:
            assert row.fingerprint % (1 << 64) == plain_simhash(texts[row.doc_id])
    assert all(len(ids) == 1 for ids in by_print.values())
    assert {r.component_id for r in found if r.doc_id in (3, 13, 14)} == {3}


def test_empty_table(documents):
    assert near_duplicates(documents([]).select("doc_id", "text")).collect() == []
