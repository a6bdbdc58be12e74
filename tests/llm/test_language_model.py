import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lodgestar.llm import attention
from lodgestar.llm.jobs import language_model_scores
from lodgestar.llm.language_model import score_texts, training_shards

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chances_of_all_tokens_add_up_to_one():
    weights = attention.new_weights()
    state = np.random.default_rng(0).normal(size=(1, attention.WIDTH)).astype(np.float32)
    every = np.arange(attention.VOCABULARY)
    chances = np.exp(attention.log_chances(weights, np.repeat(state, len(every), axis=0), every))
    assert math.isclose(chances.sum(), 1, rel_tol=1e-4)


def test_windows_score_every_token_once_and_never_look_ahead():
    lengths = np.array([1, 32, 33, 60, 61, 500])
    places, scored = attention.windows(lengths)
    assert sorted(places[scored]) == list(range(lengths.sum()))
    weights, ids = attention.new_weights(), np.random.default_rng(1).integers(0, 2000, 200)
    whole = attention.score(weights, ids, np.array([200]))
    assert np.allclose(whole[:90], attention.score(weights, ids[:90], np.array([90])), atol=1e-4)


def test_base_score_equals_the_definition(documents, odd_texts):
    rows = [(i, t) for i, t in enumerate(odd_texts)] + [(50 + i, f"Some words {i % 5} and ONE more") for i in range(40)]
    docs = documents(rows).withColumn("learned", F.col("doc_id") % 3 != 1).withColumn("score", F.lit("own column"))
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
             for i, t in rows}
    counts = Counter(w for i, words in split.items() if i % 3 != 1 for w in words)
    total = sum(counts.values())
    found = score_texts(docs, VOCABULARY).collect()
    assert len(found) == len(rows)
    for row in found:
        words = split[row.doc_id]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isfinite(row.score) and row.score < 0


def test_every_document_is_learned_and_copies_spread_over_shards(documents):
    docs = documents([(i, "the same text" if i % 3 == 0 else f"text {i}") for i in range(3000)])
    sizes = [len(r.lengths) for r in training_shards(docs, VOCABULARY).collect()]
    assert sum(sizes) == 3000 and len(sizes) == 13 and max(sizes) < 500


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "a b"), (None, None)])
    found = score_texts(docs.withColumn("learned", F.lit(False)), VOCABULARY).collect()
    assert len(found) == 2 and all(r.n_known == 0 and r.train_tokens == 0 for r in found)
    assert score_texts(documents([]).withColumn("learned", F.lit(True)), VOCABULARY).collect() == []


def test_model_predicts_held_out_texts_better_than_word_counts(spark, sf001):
    row = language_model_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1]
