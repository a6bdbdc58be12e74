import random

from pyspark.sql import functions as F

from lodgestar.llm.line_dedup import line_chunks, remove_repeated_passages, repeated_passages


def sentence(name, words=10):
    return " ".join(f"{name}{i}" for i in range(words))


def cleaned(docs):
    return {r.doc.doc_id: r for r in remove_repeated_passages(docs).collect()}


def chunks_of(text):
    lines = text.encode().split(b"\n")
    return line_chunks(lines, [len(line.split()) for line in lines])


def test_lines_in_front_do_not_move_later_boundaries():
    lines = [sentence(f"s{i}_", 3) for i in range(200)]
    plain = {h for _, _, h in chunks_of("\n".join(lines))}
    moved = {h for _, _, h in chunks_of("\n".join(["a new line", *lines]))}
    assert len(plain - moved) <= 2 and 100 < len(plain) < 180


def test_every_passage_holds_a_whole_chunk():
    rng = random.Random(4)
    for _ in range(500):
        passage, words = [], 0
        while words < 50:
            passage.append(sentence(f"p{rng.random()}", rng.choice([0, 1, 3, 7, 7, 7, 12])))
            words += len(passage[-1].split())
        around = [[sentence(f"o{rng.random()}", rng.choice([0, 2, 5, 30])) for _ in range(3)] for _ in range(4)]
        one, two = ({h for _, _, h in chunks_of("\n".join([*a, *passage, *b]))} for a, b in (around[:2], around[2:]))
        assert one & two


def plain_removal(texts, passage_words=50):
    """Lines to remove, by comparing all runs of lines of all documents."""
    split = {i: t.split("\n") for i, t in texts.items()}
    seen, gone = {}, {i: set() for i in texts}
    for i in sorted(texts):
        for start in range(len(split[i])):
            for end in range(start + 1, len(split[i]) + 1):
                run = split[i][start:end]
                if run[0].split() and run[-1].split() and sum(len(line.split()) for line in run) >= passage_words:
                    if seen.setdefault("\n".join(run), i) < i:
                        gone[i].update(range(start, end))
    return {i: [line for k, line in enumerate(lines) if k not in gone[i] and line.split()] for i, lines in split.items()}


def test_what_goes_equals_a_comparison_of_all_runs(documents):
    rng = random.Random(9)
    pool = [sentence(f"l{i}_", rng.choice([1, 2, 4, 7, 9, 20, 55])) for i in range(60)]
    texts = {}
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(50)
            parts += pool[at:at + rng.randint(1, 9)] + [sentence(f"own{i}_{rng.random()}", rng.choice([0, 3, 9]))]
        texts[i] = "\n".join(dict.fromkeys(parts))
    found = cleaned(documents(list(texts.items())))
    assert {i: [line for line in r.clean_text.split("\n") if line.split()] for i, r in found.items()} == plain_removal(texts)


def test_rows_delivered_many_times_cost_no_more_than_their_number(spark, documents):
    text = "\n".join(sentence(f"r{i}_") for i in range(10))
    sizes = []
    for copies in (1, 200):
        docs = documents([(1, text)] * copies + [(2, text)]).withColumn("row_key", F.xxhash64("doc_id"))
        sizes.append(repeated_passages(docs).count())
    assert 0 < sizes[1] <= 200 * sizes[0]


def test_shared_passages_stay_once(documents):
    passage, block = sentence("p", 60), "\n".join(sentence(f"b{i}_") for i in range(40))
    rows = [(i, f"{sentence(f'own{i}_')}\n{passage}\n{sentence(f'end{i}_')}") for i in range(5, 30)]
    rows += [(100, f"first {sentence('x')}\n{block}"), (101, f"second {sentence('y')}\nmore\n{block}")]
    found = cleaned(documents(rows))
    assert found[5].clean_text == rows[0][1] and found[5].removed is None
    assert all(found[i].clean_text == f"{sentence(f'own{i}_')}\n{sentence(f'end{i}_')}" for i in range(6, 30))
    assert found[6].removed[0].first_doc_id == 5
    assert found[100].clean_text == rows[-2][1]
    assert found[101].removed_lines >= 34 and "second" in found[101].clean_text


def test_repeated_runs_of_short_lines_go_whole(documents):
    rows, kept = [], []
    for i, lengths in enumerate([(20, 20, 20), (49, 10, 10), (10, 10, 49), (15, 15, 15, 15), (10,) * 6, (30, 0, 30), (60, 0, 60)] * 3):
        passage = "\n".join(sentence(f"p{i}l{k}_", n) for k, n in enumerate(lengths))
        kept.append(f"{sentence(f'front{i}_')}\n{sentence(f'back{i}_')}")
        rows += [(i, f"{sentence(f'a{i}_')}\n{passage}\n{sentence(f'b{i}_')}"),
                 (100 + i, kept[-1].replace("\n", f"\n{passage}\n"))]
    found = cleaned(documents(rows))
    for i, text in enumerate(kept):
        assert found[i].clean_text == rows[2 * i][1]
        assert found[100 + i].clean_text == text
        assert [(r.start, r.first_doc_id) for r in found[100 + i].removed] == [(1, i)]


def test_one_passage_of_a_line_repeated_over_and_over_stays(documents):
    line = sentence("again", 10)
    found = cleaned(documents([(1, "\n".join([line] * 40))]))
    assert found[1].clean_text == "\n".join([line] * 5)


def test_short_common_lines_and_odd_rows_stay(documents, odd_texts):
    rows = [(i, f"Read more\n{sentence(f'a{i}_')}\nAll rights reserved") for i in range(20)]
    rows += [(100 + i, t) for i, t in enumerate(odd_texts)] + [(None, "null id"), (100, None)]
    docs = documents(rows).withColumn("removed", F.lit("a column of its own"))
    found = remove_repeated_passages(docs).collect()
    assert len(found) == len(rows)
    assert all(r.clean_text == r.doc.text for r in found)


def test_repeated_passage_within_one_document(documents):
    passage = sentence("p", 55)
    found = cleaned(documents([(1, f"{passage}\nmiddle\n{passage}")]))
    assert found[1].clean_text == f"{passage}\nmiddle"


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []
