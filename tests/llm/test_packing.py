import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgestar.llm.packing import pack_lengths, pack_sequences
from lodgestar.llm.tokens import word_encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACED = ["a  b", "a   b", "a\n b", "a \nb", "a\n \nb", " a", "a ", "it's  don't 's", "\n\n x", "x  y",
          "<|endoftext|> is a special token", "tab\t here", "a\n "]


def ids(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer(odd_texts):
    encoder = word_encoder(VOCABULARY)
    long = ["a" + blank * 1_300_000 + "b" for blank in (" ", "\n")]
    for text in [t or "" for t in odd_texts] + SPACED + long:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids(text)


@pytest.mark.parametrize("low,high,slack", [(1, 1025, 0.06), (1, 300, 0.01), (700, 1025, None), (1024, 1025, None)])
def test_packing_fits_and_is_tight(low, high, slack):
    lengths = np.random.default_rng(low).integers(low, high, 2000)
    places = pack_lengths(lengths, 1024)
    filled = np.bincount(places, weights=lengths)
    assert filled.max() <= 1024 and filled.min() > 0
    # Lengths above half a sequence each need their own.
    least = max(-(-lengths.sum() // 1024), (lengths > 512).sum())
    assert len(filled) <= least * (1 + (slack or 0))


def test_pieces_restore_every_document(documents, odd_texts):
    rows = [(i, t) for i, t in enumerate(odd_texts + SPACED)] + [(1, ""), (None, "null id"), (50, "word " * 2047)]
    docs = documents(rows).withColumn("offset", F.lit("a column of its own"))
    found = pack_sequences(docs, VOCABULARY, shard_documents=10).collect()
    sequences, whole = {}, {}
    for row in found:
        assert row.length == len(row.ids) // 4
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        whole.setdefault(row.doc_id, []).append((row.piece, row.start, bytes(row.ids)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for doc_id, text in rows:
        if doc_id == 1:
            continue
        pieces = sorted(whole[doc_id])
        joined = b"".join(p for _, _, p in pieces)
        assert np.frombuffer(joined, "<u4").tolist() == ids(text) + [2]
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert [len(p) // 4 for _, _, p in pieces[1:]] == [1024] * (len(pieces) - 1)
    checksums = pack_sequences(docs, VOCABULARY).select("ids", F.crc32("ids").alias("c")).collect()
    assert all(zlib.crc32(bytes(r.ids)) == r.c for r in checksums)


def test_empty_table(documents):
    assert pack_sequences(documents([]), VOCABULARY).collect() == []
