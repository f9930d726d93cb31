"""Text clean-up for hand-typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() only strips spaces; hand-typed fields also carry tabs,
# carriage returns and form feeds at their ends.
_EDGE_SPACE = r"^\s+|\s+$"


def trim_ws(col: Column | str) -> Column:
    """Strip white space (spaces, tabs, line ends) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    return F.nullif(trim_ws(col), F.lit(""))


def folded(col: Column | str) -> Column:
    """Text for comparing without case: trimmed and lower-cased, NULL if blank."""
    return F.lower(blank_to_null(col))


def guest_key(email: Column | str) -> Column:
    """Guest identity from an e-mail: trimmed and lower-cased, NULL if blank."""
    return folded(email)
