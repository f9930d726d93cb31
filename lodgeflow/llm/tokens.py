"""Exact tokenizer results at corpus scale, by way of text pieces between white space.

A tokenizer that drops white space never joins characters across it, so a text's ids are those
of its white-space-separated pieces, one after the other.  Most pieces of a corpus are common,
so a small table of pieces already encoded saves most of the work.
"""

from __future__ import annotations

import re

import numpy as np

# Pieces longer than this, or beyond so many, are encoded each time they occur.
LONGEST_KEPT = 64
MOST_KEPT = 1_000_000
# Signs that end a piece; no pre-token of letters or digits holds any.
TRAILING = b".,;:!?*#$%&|"
PROBES = ("a b", "word. 1, a!? b|", "The end.\nIt's 42, isn't it?", " x\t\ty ", "café ́ 1 2 - - 's")


def open_tokenizer(vocabulary: str):
    """The tokenizer in this JSON text, checked to treat the text between white space independently."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    for probe in PROBES:
        parts = re.findall(r"[.,;:!?*#$%&|]+|[^\s.,;:!?*#$%&|]+", probe)
        apart = [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids]
        if apart != tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError("this tokenizer joins text across white space or signs; encoding by pieces would be wrong")
    return tokenizer


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceIds(dict):
    """From a piece of text without ASCII white space, as UTF-8, to its ids as little-endian 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = open_tokenizer(vocabulary)
        self.ignores_case = self.tokenizer.encode("Aa").ids == self.tokenizer.encode("aa").ids
        self.model = self.tokenizer.model
        self.reads_letters = all(self.letters(w) == self.tokenizer.encode(w, add_special_tokens=False).ids
                                 for w in ("a", "word", "deobfuscation", "qxzjkv"))

    def letters(self, word: str) -> list[int]:
        """Ids of lower-case ASCII letters: one pre-token that needs no normalising, so the model alone will do."""
        return [token.id for token in self.model.tokenize(word)]

    def __missing__(self, piece: bytes) -> bytes:
        plain = piece.lower() if self.ignores_case and b"<|" not in piece else piece
        word = plain.rstrip(TRAILING)
        if word != plain and word[-1:].isalnum():  # signs behind an ASCII letter or digit are encoded apart from it
            data = self[word] + self[plain[len(word):]]
        elif plain != piece:
            data = self[plain]
        elif self.reads_letters and piece.isalpha() and piece.islower() and piece.isascii():
            data = np.array(self.letters(piece.decode()), "<u4").tobytes()
        else:
            ids = self.tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False).ids
            data = np.array(ids, "<u4").tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[piece] = data
        return data

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))
