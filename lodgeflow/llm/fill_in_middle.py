"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

Where to cut is drawn as a rank among the text's units (code points, or whatever a pattern matches), so the
text must be entered at the n-th unit.  An indexable skip list does that: every link of its lanes carries how
many units and how many code points it skips, and going down the lanes while adding up these widths ends exactly
at the unit sought.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import map_texts

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# One link of a lane skips so many links of the lane below.
SKIP = 32


class SkipList:
    """Lanes of links over a text's units, the lowest first; a link holds its widths in units and in code points.

    Which links a higher lane joins is fixed, not drawn, so the list is balanced and two equal texts have equal lists.
    """

    def __init__(self, widths: np.ndarray):
        units, points = np.ones(len(widths), np.int8), widths
        self.lanes = [(units, points)]
        while len(units) > SKIP:
            starts = np.arange(0, len(units), SKIP)
            units, points = (np.add.reduceat(lane, starts, dtype=np.int64) for lane in (units, points))
            self.lanes.append((units, points))

    def code_points_before(self, rank: int) -> int:
        """How many code points stand before the unit of this rank, counted from 0; all of them if there is none."""
        at = points_before = 0
        left = rank
        for units, points in reversed(self.lanes):
            at *= SKIP
            while at < len(units) and units[at] <= left:
                left -= int(units[at])
                points_before += int(points[at])
                at += 1
        return points_before


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit; what lies between two matches goes to the later one, what follows the last to that."""
    if unit is None:
        return np.ones(len(text), np.int8)
    ends = [m.end() for m in unit.finditer(text) if m.end() > m.start()]
    if text and not ends:
        return np.array([len(text)])
    if ends:
        ends[-1] = len(text)
    return np.diff(np.array([0, *ends], np.int64))


def cut_for_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, marks: dict[str, str] = MARKS, unit: str | None = None) -> DataFrame:
    """Per row: its id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of the others, or
    ``plain`` (the text as it is, widths null) for ``plain_percent`` of texts, empty or null ones, and those that hold a mark.
    All is drawn from a hash of ``seed`` and the id, so a rerun cuts alike and rows with one id are cut by the same
    numbers; a null id counts as empty text.  ``unit`` is a regular expression; without one, units are code points.
    """
    if any(m[0] in other[1:] for m in marks.values() for other in marks.values()) or len(set(marks.values())) < len(marks):
        raise ValueError("marks must differ, and none may hold another's first character behind its own")
    prefix_mark, suffix_mark, middle_mark = (marks[k] for k in ("prefix", "suffix", "middle"))

    rows = docs.select(id_col, F.struct(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).alias("_row"))

    def start():
        pattern = re.compile(unit) if unit else None

        def of_row(row: dict) -> tuple:
            text = row["text"] or ""
            widths = unit_widths(text, pattern)
            n = len(widths)
            digest = hashlib.sha256(f"{seed}:{row['id'] or ''}".encode()).hexdigest()
            first, second, third, fourth = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
            if not text or third % 100 >= 100 - plain_percent or any(m in text for m in marks.values()):
                return n, "plain", None, None, text
            units = SkipList(widths)
            a, b = (units.code_points_before(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            if fourth % 100 < suffix_first_percent:
                return n, "spm", a, b - a, "".join((suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
            return n, "psm", a, b - a, "".join((prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))

        return of_row

    return map_texts(rows, [id_col], "_row", {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long",
                                              "output": "string"}, start)


def restored_text(output: Column, form: Column, marks: dict[str, str] = MARKS) -> Column:
    """The text that ``cut_for_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks.values()))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
