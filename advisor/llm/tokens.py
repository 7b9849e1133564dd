"""Token ids of whole texts with a byte-level BPE vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside or at the end of a longer run of white space: such texts are encoded in one piece.
_LONG_SPACE = re.compile(r"\s (?:\s|$)")


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by token bytes: the file writes printable bytes as themselves and the others from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class Encoder(dict):
    """Encodes texts and remembers the ids of the first ``remembered`` distinct words.

    Byte-level BPE never joins a space to the word before it, so a text falls
    into independent words at its spaces, and most words of a corpus repeat.
    Strings of the vocabulary's added tokens have one id each, wherever they
    stand.  Ids are little-endian unsigned integers of ``width`` bytes, two if
    the vocabulary allows.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        import tiktoken
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = _byte_ranks({t: i for t, i in spec["model"]["vocab"].items() if t not in special})
        self._encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self.code, self.width = ("H", 2) if max(*ranks.values(), *special.values()) < 1 << 16 else ("I", 4)
        self.remembered = remembered
        self._added = {t: array(self.code, [i]).tobytes() for t, i in special.items()}
        # Of two that start at the same place the longer one counts.
        self._any_added = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = array(self.code, self._encode(word)).tobytes()
        if len(self) < self.remembered:
            self[word] = ids
        return ids

    def ids(self, text: str, end_id: int | None = None) -> bytes:
        """The ids of one text, followed by ``end_id`` if given."""
        end = b"" if end_id is None else array(self.code, [end_id]).tobytes()
        out, at = [], 0
        for found in self._any_added.finditer(text):
            out += [self._plain_ids(text[at:found.start()]), self._added[found[0]]]
            at = found.end()
        return b"".join([*out, self._plain_ids(text[at:]), end])

    def _plain_ids(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if "\0" in text or _LONG_SPACE.search(text):
            return array(self.code, self._encode(text)).tobytes()
        return b"".join([self[w] for w in text.replace(" ", "\0 ").split("\0")])

    def array(self, ids: bytes) -> np.ndarray:
        """Packed ids as an array."""
        return np.frombuffer(ids, dtype=f"<u{self.width}")


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept between tasks."""
    return Encoder(path)
