"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
MDY_DATE_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def iso_date_strict(text: Column) -> Column:
    """``YYYY-MM-DD`` naming a real date, else NULL.

    The shape test matters: Spark's parser alone accepts ``2026`` or
    ``2026-2-3``; ``try_to_date`` then rejects impossible days such as
    ``2026-02-30``.
    """
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def sheet_date(text: Column) -> Column:
    """A rate-sheet date: ISO ``YYYY-MM-DD`` or ``M/D/YYYY``; NULL otherwise."""
    month = F.regexp_extract(text, MDY_DATE_SHAPE, 1)
    day = F.regexp_extract(text, MDY_DATE_SHAPE, 2)
    year = F.regexp_extract(text, MDY_DATE_SHAPE, 3)
    iso_from_mdy = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return (F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(MDY_DATE_SHAPE), F.try_to_date(iso_from_mdy, "yyyy-MM-dd")))


def days_in_month(day: Column) -> Column:
    return F.dayofmonth(F.last_day(day))


def iso_timestamp_text(ts: Column) -> Column:
    """Millisecond ISO-8601 text with a ``Z`` suffix, as the audit payloads hold it."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def ntz_literal(ts) -> Column:
    """A zone-less timestamp literal (stored times are zone-less UTC)."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, whatever the session zone."""
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("bigint")
    fraction = F.date_format(ts, "SSSSSS").cast("bigint")
    return day * 86_400_000_000 + seconds * 1_000_000 + fraction
