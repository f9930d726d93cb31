"""Lists: bookings and rates in a window, upcoming movements, the property catalog.

Optional parameters add a filter only when given, so a NULL parameter filters
nothing and Catalyst pushes the remaining predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.stays import live_bookings
from lodgeflow.sources.tables import prune_bookings, prune_rates

BOOKING_FIELDS = ["booking_id", "unit_id", "check_in", "check_out", "total_price", "first_name",
                  "last_name", "email", "phone", "birth_month", "birth_year", "created_by",
                  "created_at", "modified_by", "modified_at"]


def _units_of(units: DataFrame, property_id: int | None) -> DataFrame:
    if property_id is not None:
        units = units.filter(F.col("property_id") == property_id)
    return units.select("unit_id")


def bookings_in_window(bookings: DataFrame, units: DataFrame, property_id: int | None = None,
                       start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Live bookings overlapping ``[start, end)``; a stay touching an end is out."""
    b = prune_bookings(bookings, end).filter(~F.col("is_deleted"))
    if start is not None:
        b = b.filter(F.col("check_out") > F.lit(start))
    if end is not None:
        b = b.filter(F.col("check_in") < F.lit(end))
    b = b.join(_units_of(units, property_id), "unit_id", "left_semi")
    return live_bookings(b, BOOKING_FIELDS[1:]).select(*BOOKING_FIELDS).orderBy("check_in", "booking_id")


def rates_in_window(rates: DataFrame, units: DataFrame, unit_id: int | None = None,
                    property_id: int | None = None, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Stored rate rows on the closed range ``[start, end]``, by date."""
    r = prune_rates(rates, start, end)
    if unit_id is not None:
        r = r.filter(F.col("unit_id") == unit_id)
    if start is not None:
        r = r.filter(F.col("rate_date") >= F.lit(start))
    if end is not None:
        r = r.filter(F.col("rate_date") <= F.lit(end))
    r = r.join(_units_of(units, property_id), "unit_id", "left_semi")
    return r.select("rate_id", "unit_id", "rate_date", "nightly_rate").orderBy("rate_date", "rate_id")


def guest_name(first: str = "first_name", last: str = "last_name"):
    """First and last name joined by one space, leaving out NULL or empty parts."""
    return F.concat_ws(" ", F.nullif(F.col(first), F.lit("")), F.nullif(F.col(last), F.lit("")))


def upcoming_movements(bookings: DataFrame, units: DataFrame, as_of: dt.date, days: int = 14,
                       property_id: int | None = None) -> DataFrame:
    """Live bookings arriving or departing within ``[as_of, as_of + days]``.

    A stay spanning the whole window neither arrives nor departs in it, so it
    is not listed.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    lo, hi = F.lit(as_of), F.date_add(F.lit(as_of), days)
    moving = bookings.filter(~F.col("is_deleted")
                             & (F.col("check_in").between(lo, hi) | F.col("check_out").between(lo, hi)))
    u = units if property_id is None else units.filter(F.col("property_id") == property_id)
    once = live_bookings(moving, ["unit_id", "check_in", "check_out", "first_name", "last_name"])
    return (once.join(u.select("unit_id", "unit_label"), "unit_id")
            .select("booking_id", "unit_label", "check_in", "check_out", guest_name().alias("guest"))
            .orderBy("check_in", "booking_id"))


def property_catalog(properties: DataFrame, units: DataFrame) -> DataFrame:
    """Properties by name, each with its active units sorted by label (binary), then id.

    A group is one building's units, bounded by what a building holds, so the
    per-property array stays small; the aggregate is partial before the shuffle.
    """
    active = (units.filter(F.col("is_active"))
              .groupBy("property_id")
              .agg(F.array_sort(F.collect_list(F.struct("unit_label", "unit_id"))).alias("units")))
    return (properties.join(active, "property_id")
            .select("property_id", "name", "short_code", "units")
            .orderBy("name", "property_id"))


def inactive_unit_bookings(bookings: DataFrame, units: DataFrame) -> DataFrame:
    """Live bookings whose unit is missing from the unit table or inactive."""
    live = live_bookings(bookings, ["unit_id", "check_in"])
    u = units.select("unit_id", "is_active")
    issue = (F.when(F.col("is_active").isNull(), F.lit("missing unit"))
             .when(~F.col("is_active"), F.lit("inactive unit")))
    return (live.join(u, "unit_id", "left")
            .select("booking_id", "unit_id", "check_in", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


BOOKINGS_IN_WINDOW_SQL = """
SELECT DISTINCT b.booking_id, b.unit_id, b.check_in, b.check_out, b.total_price, b.first_name,
       b.last_name, b.email, b.phone, b.birth_month, b.birth_year, b.created_by, b.created_at,
       b.modified_by, b.modified_at
FROM bookings b
WHERE NOT b.is_deleted AND b.unit_id IN (SELECT unit_id FROM rental_units)
"""

RATES_IN_WINDOW_SQL = """
SELECT r.rate_id, r.unit_id, r.rate_date, r.nightly_rate
FROM rates r WHERE EXISTS (SELECT 1 FROM rental_units u WHERE u.unit_id = r.unit_id)
"""

# Movements over the fortnight from 2025-06-15.
UPCOMING_MOVEMENTS_SQL = """
SELECT DISTINCT b.booking_id, u.unit_label, b.check_in, b.check_out,
       concat_ws(' ', nullif(b.first_name, ''), nullif(b.last_name, '')) AS guest
FROM bookings b JOIN rental_units u ON u.unit_id = b.unit_id
WHERE NOT b.is_deleted
  AND (b.check_in BETWEEN DATE '2025-06-15' AND DATE '2025-06-29'
       OR b.check_out BETWEEN DATE '2025-06-15' AND DATE '2025-06-29')
"""

PROPERTY_CATALOG_SQL = """
SELECT p.property_id, p.name, p.short_code,
       list(struct_pack(unit_label := u.unit_label, unit_id := u.unit_id)
            ORDER BY u.unit_label COLLATE "binary", u.unit_id) AS units
FROM lodging_properties p JOIN rental_units u ON u.property_id = p.property_id
WHERE u.is_active
GROUP BY p.property_id, p.name, p.short_code
"""

INACTIVE_UNIT_BOOKINGS_SQL = """
SELECT DISTINCT b.booking_id, b.unit_id, b.check_in,
       CASE WHEN u.unit_id IS NULL THEN 'missing unit' ELSE 'inactive unit' END AS issue
FROM bookings b LEFT JOIN rental_units u ON u.unit_id = b.unit_id
WHERE NOT b.is_deleted AND (u.unit_id IS NULL OR NOT u.is_active)
"""
