"""Token ids of a byte-level BPE vocabulary, with the ids of words remembered."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's own pre-tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000
# The fast splitter fails on far longer runs of white space than this.
LONG_BLANK = re.compile(r"\s{50000}")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordEncoder:
    """Encodes texts to ids equal to those of ``tokenizers`` without added special tokens.

    A word with one space in front of it is split and merged independently of its
    neighbours, so its ids are looked up after the first time. Texts with other
    white space around a space are encoded whole. Texts that hold the string of a
    special token or a very long run of white space go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        described = json.loads(content)
        self.whole = Tokenizer.from_str(content)
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        self.end = self.whole.get_vocab_size() - 1
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in described["model"]["vocab"].items()
                 if piece not in self.special}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})
        self.opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens_word[[i for piece, i in ranks.items() if piece.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in the machine's (little-endian) order."""
        if any(token in text for token in self.special) or len(text) > 50_000 and LONG_BLANK.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = text.split(" ")
        if first[-1:].isspace():
            return self._ids(text)
        known = self.known
        ids = list(map(known.get, words))
        if None in ids:
            missing = [i for i, found in enumerate(ids) if found is None]
            new = [words[i] for i in missing]
            if not all(new) or any(word[0].isspace() or word[-1].isspace() for word in new):
                return self._ids(text)
            for i, found in zip(missing, self._word_ids(new)):
                ids[i] = found
            if len(known) < REMEMBERED:
                known.update(zip(new, map(ids.__getitem__, missing)))
        return self._ids(first) + b"".join(ids)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space in front, from one call for all."""
        data = self._ids(" " + " ".join(words))
        starts = (4 * np.flatnonzero(self.opens_word[np.frombuffer(data, "<u4")])).tolist()
        return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
