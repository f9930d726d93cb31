"""Erasing guests' personal data from old bookings and from the audit payloads that repeat it."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.audit import payload_map

ERASED = "erased"
PERSONAL = ("lastName", "email", "phone", "birthMonth", "birthYear")

_TEXT = r'"(?:[^"\\]++|\\.)*+"'


def _value(depth: int = 6) -> str:
    """A pattern for a JSON value, strings matched whole; objects and arrays may lie ``depth`` deep in each other."""
    nested = r"(?!)"
    for _ in range(depth):
        nested = rf'[\[{{](?:[^"\[\]{{}}]++|{_TEXT}|{nested})*+[\]}}]'
    return rf'(?:{_TEXT}|[^"\[\]{{}},\s]++|{nested})'


_FIELD = rf"{_TEXT}\s*+:\s*+{_value()}"
_OBJECT = rf"(?s)\A\s*+\{{\s*+(?:{_FIELD}\s*+(?:,\s*+{_FIELD}\s*+)*+)?+\}}\s*+\z"


class ErasedTables(NamedTuple):
    bookings: DataFrame
    audit_log: DataFrame  # payloads as JSON text


def _without_guest(payload: str) -> Column:
    """The JSON object with its own personal fields erased, not those of objects within it; NULL if it is none."""
    def erased(field: Column) -> Column:
        key = F.regexp_extract(field, rf"(?s)\A({_TEXT})", 1)
        return (F.when(key == '"firstName"', F.lit(f'"firstName":"{ERASED}"'))
                .when(key.isin([f'"{name}"' for name in PERSONAL]), F.concat(key, F.lit(":null"))).otherwise(field))

    fields = F.transform(F.regexp_extract_all(payload, F.lit(f"(?s){_FIELD}"), F.lit(0)), erased)
    whole = F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))
    return F.when(F.col(payload).rlike(_OBJECT) & payload_map(payload).isNotNull(), whole)


def erase_guest_data(bookings: DataFrame, audit_log: DataFrame, cutoff: dt.date) -> ErasedTables:
    """Both tables without the guests of stays that ended before ``cutoff``.

    Audited bookings that are no longer stored are erased too; ids compare ignoring case.  The first
    name becomes 'erased', the other personal fields NULL.  A payload of such a booking that is no
    JSON object becomes NULL.  Erasing twice changes nothing.
    """
    due = F.col("check_out") < F.lit(cutoff)
    erased = bookings.withColumns(
        {"first_name": F.when(due, F.lit(ERASED)).otherwise(F.col("first_name"))}
        | {c: F.when(~due, F.col(c)) for c in ("last_name", "email", "phone", "birth_month", "birth_year")})
    kept = (bookings.filter(~due).select(F.upper("booking_id").alias("_id"), F.lit(True).alias("_kept")).distinct())
    is_due = (F.col("entity_type") == "Booking") & F.col("_kept").isNull()
    log = audit_log.join(kept, F.upper("entity_id") == F.col("_id"), "left")
    log = log.select(*[F.when(is_due, _without_guest(c)).otherwise(F.col(c)).alias(c)
                       if c in ("old_values", "new_values") else F.col(c) for c in audit_log.columns])
    return ErasedTables(erased, log)


def with_payload_maps(audit_log: DataFrame) -> DataFrame:
    """The log with both payloads as maps of key to value text, numbers as written."""
    return audit_log.withColumns({c: payload_map(c) for c in ("old_values", "new_values")})
