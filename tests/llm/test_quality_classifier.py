import numpy as np
from pyspark.sql import functions as F

from lodgestar.llm.jobs import document_quality_scores
from lodgestar.llm.quality_classifier import SHAPES, SIZE, SLOTS, pooled, score_documents, word_slots
from lodgestar.llm.tables import read_table


def test_words_and_means_equal_a_plain_count(odd_texts):
    vectors = np.random.default_rng(0).normal(size=(SLOTS + SHAPES, SIZE)).astype(np.float32)
    texts = [(t or "").encode() for t in odd_texts]
    found = pooled(texts, vectors)
    for text, row in zip(texts, found):
        words = text.split()
        assert np.isclose(row[-1], np.log1p(len(words)) / 10)
        own = [word_slots(np.frombuffer(w, np.uint8)) for w in words]
        mean = np.mean([vectors[s[0]] for _, s, _ in own], axis=0) if own else np.zeros(SIZE)
        assert np.allclose(row[:SIZE], mean, atol=1e-4)


def test_words_that_differ_in_the_middle_are_told_apart():
    text = b"international inteXXXXXonal x international inte\xc3\xa9XXXonal "
    _, letters, _ = word_slots(np.frombuffer(text, np.uint8))
    assert letters[0] == letters[3] and len(set(letters.tolist())) == 4


def test_held_out_labels_are_predicted(spark, sf001):
    labels = read_table(spark, sf001, "labels").where("quality is not null")
    rows = document_quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert good.predicted.mean() > 0.93 and bad.predicted.mean() < 0.35
    assert rows.score.between(0, 1).all()


def test_odd_rows_get_a_score(spark, documents, odd_texts):
    docs = documents(list(enumerate(odd_texts)) + [(None, "x"), (0, "again")]).withColumn("score", F.lit("own column"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(9, None)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        found = score_documents(docs, known).collect()
        assert len(found) == len(odd_texts) + 2 and all(0 <= r.score <= 1 for r in found)
    assert score_documents(documents([]), labels).collect() == []
