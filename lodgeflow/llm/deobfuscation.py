"""Restoring disguised words by a noisy-channel model.

A disguised word is read as a lattice: a digit or sign may stand for a letter or be a separator, a
letter held down may stand once, and letters set apart may belong together.  The Viterbi path through
the lattice under a character trigram model is the restored text.  A word of plain letters, none of
them doubled, has a single path and is returned as it is; one with a doubled letter is kept as it is
written beside what it is restored to.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a sign or digit may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Costs in nats: reading a sign as a letter it resembles or, despite that, as none; reading any other sign as
# nothing or as a word break; dropping a doubled letter; dropping or keeping one that is there a third time.
AS_LETTER, AS_NO_LETTER, AS_NOTHING, AS_BREAK = 0.5, 8.0, 1.0, 3.0
DROP_DOUBLE, DROP_MORE, KEEP_MORE = 3.0, 0.0, 6.0

SYMBOLS = 27  # a to z, and one for everything else
CODES = np.array([b - 96 if 97 <= b <= 122 else 0 for b in range(256)], np.int64)

# What is cut off a word's start and end: first every sign, then only what stands for no letter there.  An exclamation
# mark counts both ways on its own, since it often follows a word that ends in another such sign.
STARTS = [re.compile(rf"^[\"'«»„“”‘’{letters}\[{{<¿¡.,;:*#%&-]+") for letters in ("(", "")]
ENDS = [re.compile(rf"[\"'«»„“”‘’)\]}}>.,;:?{letters}*#%&-]+$") for letters in ("!$|", "!", "")]
EDGE_LETTERS = re.compile(r"[(!$|]")
DOUBLED, HELD = re.compile(r"(.)\1"), re.compile(r"(.)\1\1")
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")


def character_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each character trigram (``code``) occurs in all of the texts."""
    def run(batches):
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = (text.as_py() or "").lower().encode("utf-8", "replace")
                c = CODES[np.frombuffer(data, np.uint8)]
                if len(c) > 2:
                    total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=len(total))
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], names=["code", "n"])

    return texts.select(text_col).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def character_model(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Costs in nats of each character after each two others, learnt from all of the texts."""
    counts = np.zeros(SYMBOLS ** 3)
    for row in character_counts(texts, text_col).collect():  # at most 27 ** 3 rows
        counts[row["code"]] = row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(0)
    backed = (pairs + 1) / (pairs.sum(1, keepdims=True) + SYMBOLS)
    return -np.log((counts + 5 * backed[None]) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, costs: list) -> str:
    """The likeliest reading of ``word``, in lower case; it may hold spaces where signs were word breaks.

    The signs that ``trimmed`` leaves on at an edge are letters there.
    """
    states = {(0, 0): (0.0, "")}
    run = 0
    inner = [k for k, char in enumerate(word) if char.isalnum()] or [0]
    for k, char in enumerate(word):
        run = run + 1 if k and char == word[k - 1] else 1
        if char.isalpha():
            options = [(char, 0.0 if run < 3 else KEEP_MORE)]
            if run > 1:
                options.append(("", DROP_DOUBLE if run == 2 and word[k + 1:k + 2] != char else DROP_MORE))
        elif char == " ":
            options = [("", 0.0), (" ", AS_BREAK)]
        elif char == "(" and k < inner[0] or char in "!$|" and k > inner[-1]:
            options = [(c, AS_LETTER if run < 3 else KEEP_MORE) for c in LOOKALIKES[char]]
            options += [("", DROP_MORE)] if run > 2 else []
        else:
            letters = LOOKALIKES.get(char, "")
            options = [(c, AS_LETTER) for c in letters]
            options += [("", AS_NO_LETTER), (" ", AS_NO_LETTER)] if letters else [("", AS_NOTHING), (" ", AS_BREAK)]
        reached: dict = {}
        for (a, b), (cost, text) in states.items():
            for out, price in options:
                if out:
                    c = ord(out) - 96 if "a" <= out <= "z" else 0
                    state, total = (b, c), cost + price + costs[a][b][c]
                else:
                    state, total = (a, b), cost + price
                if state not in reached or total < reached[state][0]:
                    reached[state] = total, text + out
        states = reached
    return min((cost + costs[a][b][0], text) for (a, b), (cost, text) in states.items())[1]


def trimmed(word: str) -> list[str]:
    """``word`` without the signs around it, then with those that may be letters still on."""
    if not EDGE_LETTERS.search(word):
        return [ENDS[0].sub("", STARTS[0].sub("", word))]
    return list(dict.fromkeys(end.sub("", start.sub("", word)) for start in STARTS for end in ENDS))


class Readings(dict):
    """From a lower-case word to the words it reads as; ``others`` has what else it may read as."""

    def __init__(self, costs: np.ndarray, most: int = 300_000):
        super().__init__()
        self.costs, self.most = costs.tolist(), most
        self.others: dict[str, set[str]] = {}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if word.isalpha() and not DOUBLED.search(word):
            self[word] = found = (word,)
            return found
        core, *wider = trimmed(word)
        if not any(map(str.isalpha, core)):
            core, wider = "", []
        written = core
        if not core.isalpha() or DOUBLED.search(core):
            core = restore(core, self.costs)
        self[word] = found = tuple(core.split())
        others = {w for x in wider for w in restore(x, self.costs).split()}
        if written.isalpha() and not HELD.search(written):
            others.add(written)
        others.difference_update(found)
        if others:
            self.others[word] = others
        return found

    @staticmethod
    def written(text: str | None) -> set[str]:
        """The different words of a text as they are written, in lower case, and runs of letters set apart."""
        text = (text or "").lower()
        words = set(text.split())
        words.update(SPACED.findall(text))
        return words

    def make_room(self) -> None:
        """Forget all readings once there are too many."""
        if len(self) > self.most:
            self.clear()
            self.others.clear()

    def of_text(self, text: str | None) -> dict[str, str]:
        """The different words of a text after restoring, letters set apart read together too.

        The value of a further reading is the word it is a reading of, so that both can count as one; others have
        themselves.
        """
        self.make_room()
        words = self.written(text)
        found = {w: w for word in words for w in self[word]}
        further: dict[str, str] = {}
        for word in words & self.others.keys():
            main = min(self[word], default="")
            for w in self.others[word]:
                further[w] = min(main or w, further.get(w, main or w))
        return further | found if further else found
