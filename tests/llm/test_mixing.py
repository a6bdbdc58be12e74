import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lodgestar.llm.mixing import block_slots, mixed_documents, mixed_spans, placed_documents, taken_words


def plain_targets(sizes):
    """Hand the excess on by weight, round after round, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, capped, left = {}, set(), Fraction(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in capped]
        total = sum(weight[s] for s in free)
        target.update({s: left * weight[s] / total for s in free})
        above = [s for s in free if target[s] > 3 * sizes[s]]
        if not above:
            return target
        for s in above:
            target[s] = Fraction(3 * sizes[s])
            left -= target[s]
        capped |= set(above)


def many(count, words, source, first):
    return [(first + i, " ".join(f"{source}{i}w{k}" for k in range(words + i % 7)), "en", source) for i in range(count)]


@pytest.mark.parametrize("block_words", [4, 64])
def test_sources_meet_their_targets(documents, odd_texts, block_words):
    rows = many(300, 40, "a", 0) + many(30, 10, "b", 1000) + many(3, 5, "ç", 2000) + many(90, 30, "zz", 3000)
    rows += [(5000 + i, t, "en", None) for i, t in enumerate(odd_texts)] + [(None, "no id", None, "a")] * 2
    docs = documents(rows).withColumn("taken", F.lit("a column of its own"))
    placed = placed_documents(docs, bucket_rows=50)
    spans = mixed_spans(placed, block_words=block_words, shard_words=500)
    found = taken_words(placed, spans).collect()
    assert len(found) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for row in found:
        sizes[row.source_id] += row["size"]
        taken[row.source_id] += row.taken
        target[row.source_id] = row.target
        assert row.taken <= 3 * row["size"]
    words = defaultdict(int)
    for _, text, _, source in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = plain_targets(dict(words))
    names = sorted((s for s in words if s is not None)) + [None]
    for place, source in enumerate(names, 1):
        assert sizes[place] == words[source]
        assert target[place] == pytest.approx(float(expected[source]))
        assert taken[place] == pytest.approx(target[place], abs=0.51)
    again = taken_words(placed, mixed_spans(placed, block_words=block_words, shard_words=500)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert spans.select("shard").distinct().count() > 5


def test_mixed_documents_hold_the_taken_words(documents):
    rows = many(40, 50, "a", 0) + many(40, 9, "b", 100)
    docs = documents(rows)
    placed = placed_documents(docs)
    spans = mixed_spans(placed, block_words=16)
    made = mixed_documents(docs, spans)
    assert made.columns == docs.columns
    texts, counted = dict((r[0], r[1]) for r in rows), Counter()
    for row in made.collect():
        assert row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        counted[row.doc_id] += len(row.text.split())
    taken = {r.doc_id: r.taken for r in taken_words(placed, spans).collect() if r.taken}
    assert counted == taken


def test_shards_hold_what_their_slots_drew(documents, tmp_path):
    """Every document is one block here, so each drawn slot is one document of its shard."""
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(8)), "en", "ab"[i % 4 > 0]) for i in range(400)]
    docs = documents(rows)
    placed = placed_documents(docs)
    spans = mixed_spans(placed, block_words=8, shard_words=200)
    sources = placed.select("source_id", "source_size", "target").distinct()
    slots = block_slots(sources, 8, 3200 // 200 + 1, seed=7).where("words = 8").groupBy("source_id", "shard").count()
    drawn = {("ab"[r.source_id - 1], r.shard): r["count"] for r in slots.collect()}
    mixed_documents(docs, spans, with_place=True).write.parquet(str(tmp_path / "mix"))
    found, files = Counter(), defaultdict(list)
    written = docs.sparkSession.read.parquet(str(tmp_path / "mix")).select("*", "_metadata.file_path")
    for row in written.collect():
        found[row.source, row.shard] += len(row.text.split()) == 8
        files[row.file_path].append((row.shard, row.draw))
    assert len({shard for _, shard in drawn}) > 10 and {k: n for k, n in found.items() if n} == drawn
    assert all(places == sorted(places) for places in files.values())
    assert sum(len({shard for shard, _ in places}) for places in files.values()) == len({s for _, s in drawn})


def test_empty_table_and_texts_without_words(documents):
    for rows in ([], [(1, None), (2, " ")]):
        placed = placed_documents(documents(rows))
        assert [r.taken for r in taken_words(placed, mixed_spans(placed)).collect()] == [0] * len(rows)
