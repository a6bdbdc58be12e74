"""Whole results of the corpus jobs against plain versions over the same small tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from lodgestar.llm import jobs
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCALES = ["sf0.001", "odd"]


def table(scale, name):
    return pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet")).to_pylist()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def bag(rows):
    return Counter(map(tuple, rows))


def smallest_reachable(ids, linked):
    """For each key the smallest id of all keys that links lead to."""
    top = {key: key for key in ids}

    def root(key):
        while top[key] != key:
            key = top[key]
        return key
    keys = list(ids)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if linked(a, b):
                top[root(a)] = root(b)
    groups = defaultdict(list)
    for key in keys:
        groups[root(key)] += ids[key]
    return {key: min((i for i in groups[root(key)] if i is not None), default=None) for key in keys}


def shingles(words, n):
    return [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


@pytest.mark.parametrize("scale", SCALES)
def test_nearest_embeddings(spark, scale):
    whole = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table(scale, "embeddings")
             if r["vec_id"] is not None and r["embedding"] is not None
             and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    width = max(map(len, whole.values()))
    ids = np.array(sorted(whole))
    vectors = np.array([whole[i] + [0] * (width - len(whole[i])) for i in ids])
    expected = set()
    for q in ids[ids % 50 == 0]:
        scores = vectors @ vectors[np.searchsorted(ids, q)]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected |= {(q, rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    found = [tuple(r)[:4] for r in jobs.nearest_embeddings(spark, data_dir(scale)).collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicate_documents(spark, scale):
    docs, prints, ids = table(scale, "documents"), [], defaultdict(list)
    places = np.arange(64, dtype=np.uint64)
    for doc in docs:
        hashes = np.array([xxhash.xxh64_intdigest(s, seed=42) for s in shingles(WORD.findall(lowered(doc["text"])), 3)],
                          dtype=np.uint64)
        ones = ((hashes[:, None] >> places) & np.uint64(1)).sum(axis=0)
        prints.append(sum(1 << i for i in range(64) if 2 * int(ones[i]) > len(hashes)))
        ids[prints[-1]].append(doc["doc_id"])
    component = smallest_reachable(ids, lambda a, b: (a ^ b).bit_count() <= 2)
    expected = bag((doc["doc_id"], f"{p:016x}", component[p]) for doc, p in zip(docs, prints))
    assert bag(jobs.near_duplicate_documents(spark, data_dir(scale)).collect()) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_documents_sharing_shingles(spark, scale):
    docs, ids = table(scale, "documents"), defaultdict(list)
    sets = [frozenset(shingles(WORD.findall(lowered(doc["text"])), 4)) for doc in docs]
    for doc, found in zip(docs, sets):
        ids[found].append(doc["doc_id"])

    def linked(a, b):
        if min(len(a), len(b)) * 100 < max(len(a), len(b)) * 80:
            return False
        both = len(a & b)
        return 100 * both >= 80 * (len(a) + len(b) - both) > 0
    component = smallest_reachable(ids, linked)
    expected = bag((doc["doc_id"], len(s), component[s] if s else doc["doc_id"]) for doc, s in zip(docs, sets))
    found = jobs.documents_sharing_shingles(spark, data_dir(scale)).collect()
    assert bag(tuple(r)[:3] for r in found) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


@pytest.mark.parametrize("scale", SCALES)
def test_document_quality_rules(spark, scale):
    expected = []
    for doc in table(scale, "documents"):
        text = doc["text"] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected.append((doc["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), failed))
    found = jobs.document_quality_rules(spark, data_dir(scale)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert bag(tuple(r)[:7] for r in found) == bag(expected)
    assert all(r.kept is False if r.base_failed else r.kept is not None for r in found)


@pytest.mark.parametrize("scale", SCALES)
def test_source_mix(spark, scale):
    docs = table(scale, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(WORD.findall(doc["text"] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * sizes[s]}
        for s in full or free:
            target[s] = 3 * sizes[s] if full else share * weight[s]
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    found = jobs.source_mix(spark, data_dir(scale)).collect()
    wanted = sorted((str(d["doc_id"]), len(WORD.findall(d["text"] or "")), sizes[d["source"]], round(target[d["source"]], 3)) for d in docs)
    assert sorted((str(r.doc_id), r["size"], r.source_size, round(r.target, 3)) for r in found) == wanted
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    assert abs(sum(r.taken for r in found) - sum(target.values())) <= 0.02 * sum(target.values())


@pytest.mark.parametrize("scale", SCALES)
def test_packed_documents(spark, scale):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected, total = [], 0
    for doc in table(scale, "documents"):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((doc["doc_id"], ids))
        total += len(ids)
    found = jobs.packed_documents(spark, data_dir(scale)).collect()
    sequences = defaultdict(list)
    for r in found:
        assert 0 < r.length <= 1024
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    assert len(sequences) <= 1.05 * total / 1024 + 1
    pieces = []
    firsts = Counter((r.doc_id, r.length) for r in found if r.piece == 0)
    for doc_id, ids in expected:
        short = len(ids) % 1024 or 1024
        first = short if len(ids) <= 1024 or firsts[doc_id, short] else 1024
        cuts = [0, *range(first, len(ids), 1024), len(ids)]
        pieces += [(doc_id, i, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert bag(tuple(r)[:5] for r in found) == bag(pieces)


@pytest.mark.parametrize("scale", SCALES)
def test_benchmark_like_documents(spark, scale):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in pattern.findall(lowered(text))]
    docs = [(d["doc_id"], buckets(d["text"])) for d in table(scale, "documents")]
    source, target = Counter(b for _, found in docs for b in found), Counter(
        b for row in table(scale, "benchmark") for b in buckets(row["text"]))
    s, t = sum(source.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in source}
    expected = []
    for doc_id, found in docs:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            expected.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    rows = jobs.benchmark_like_documents(spark, data_dir(scale)).collect()
    assert bag(tuple(r)[:4] for r in rows if r.doc_id is not None) == bag(expected)
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    if len(expected) == len({r[0] for r in expected}) == len(docs):
        drawn = sorted((r["rank"], r.doc_id) for r in rows if r["rank"] is not None)
        assert drawn == [(i, r[0]) for i, r in enumerate(able[:len(able) // 10], 1)]
