import random
import re

import numpy as np

from lodgestar.llm.components import connected_components
from lodgestar.llm.group_links import links_in_groups
from lodgestar.llm.minhash_dedup import (MOST_DIFFERING, WordHashes, near_duplicates, shingle_set, signature,
                                         signature_groups)


def plain_set(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_components(vertices, linked):
    label = {v: v for v in vertices}
    for i, a in enumerate(vertices):
        for b in vertices[:i]:
            if label[a] != label[b] and linked(a, b):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {v: new if x == old else x for v, x in label.items()}
    return label


def made_up_copies(rng, groups, members, words=60):
    """Random texts with copies in which a few words are changed."""
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(5, words))]
        for _ in range(rng.randint(1, members)):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(own))
    return texts


def test_components_equal_those_of_all_pairs(spark, documents, odd_texts):
    texts = made_up_copies(random.Random(1), 60, 12) + odd_texts + ["A b C", "a B c"]
    rows = list(enumerate(texts, 100))
    sets = {i: plain_set(t) for i, t in rows}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return bool(sets[a] and sets[b]) and 100 * both >= 80 * len(sets[a] | sets[b])
    expected = plain_components([i for i, _ in rows], linked)
    docs = documents(rows).selectExpr("*", "1 AS vertex", "2 AS kept")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(found[i].n_shingles == len(s) and found[i].kept == (expected[i] == i) for i, s in sets.items())


def test_join_connects_all_signatures_within_the_distance(spark):
    rng = np.random.default_rng(1)
    prints = []
    for _ in range(60):
        own = rng.integers(0, 2**16, 64).astype("<u2")
        prints.append(own)
        for _ in range(2):
            other = own.copy()
            changed = rng.choice(64, int(rng.integers(20, MOST_DIFFERING + 6)), replace=False)
            other[changed] ^= 1
            prints.append(other)
    rows = [(i, bytearray(p.tobytes())) for i, p in enumerate(prints)]
    found = {r.vertex: r.component for r in
             signature_groups(spark.createDataFrame(rows, "vertex bigint, signature binary")).collect()}
    expected = plain_components(range(len(prints)), lambda a, b: (prints[a] != prints[b]).sum() <= MOST_DIFFERING)
    assert {i: found.get(i, i) for i in range(len(prints))} == expected


def test_signatures_estimate_similarity():
    rng, known = random.Random(5), WordHashes()
    far = []
    for _ in range(300):
        words = [f"v{rng.randrange(10**6)}" for _ in range(1000)]
        a = shingle_set(" ".join(words[:900]).encode(), known, 1)
        b = shingle_set(" ".join(words[100:]).encode(), known, 1)
        far.append((np.frombuffer(signature(a), "<u2") != np.frombuffer(signature(b), "<u2")).sum())
    assert abs(np.mean(far) - 12.8) < 0.8 and np.std(far) < 4 and max(far) <= MOST_DIFFERING


def test_large_groups_are_searched_in_blocks(spark):
    """Numbers are similar if they differ by one; a chain, some pairs and loners in one group."""
    numbers = [*range(0, 50), 100, 101, 200, 201, 300, 400, 500]
    rng = random.Random(2)
    rng.shuffle(numbers)
    rows = [(7, n, bytearray(n.to_bytes(4, "little"))) for n in numbers] + [(8, 900, bytearray(4)), (8, 901, bytearray(4))]

    def comparer(contents):
        values = np.frombuffer(b"".join(contents), "<i4")
        return lambda own, others: abs(values[others] - values[own]) <= 1
    links = links_in_groups(spark.createDataFrame(rows, "group_id bigint, vertex bigint, content binary"), comparer, most=30)
    found = {r.vertex: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(50)}, 100: 100, 101: 100, 200: 200, 201: 200, 900: 900, 901: 900}


def test_null_ids_and_repeated_rows(documents):
    text = "one two three four five six"
    found = near_duplicates(documents([(None, text), (5, text), (5, text), (9, text), (None, None), (7, "")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.n_shingles) == \
        [(0, 5, False), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert {(r.doc_id, r.component_id, r.kept) for r in found if not r.n_shingles} == {(None, None, True), (7, 7, True)}


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
