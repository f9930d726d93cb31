"""Monthly occupancy and revenue per unit and per property.

All monthly figures come from ``stay_months``: a stay is cut into the calendar
months it touches, each piece carrying its night count and its exact share of
the price.  The aggregate is partial per task before the shuffle (one row per
unit-month per task), then joined to the small unit table.  Counting repeated
bookings once takes a shuffle of the live bookings before that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import days_in_month
from lodgeflow.operators.stays import live_stays, stay_months
from lodgeflow.sources.tables import prune_bookings

STAY_COLUMNS = ["unit_id", "check_in", "check_out", "total_price"]


def _stays_for(bookings: DataFrame, units: DataFrame, property_id: int | None,
               years: tuple[int, int] | None = None) -> DataFrame:
    live = bookings.filter(~F.col("is_deleted") & (F.col("check_out") > F.col("check_in")))
    if years is not None:
        # stored copies are identical, so the window filter can sit below the
        # dedupe, where it reaches the Parquet scan
        first, end = dt.date(years[0], 1, 1), dt.date(years[1] + 1, 1, 1)
        live = prune_bookings(live, dt.date(years[1], 12, 31))
        live = live.filter((F.col("check_out") > F.lit(first)) & (F.col("check_in") < F.lit(end)))
    if property_id is not None:
        own_units = units.filter(F.col("property_id") == property_id).select("unit_id")
        live = live.join(own_units, "unit_id", "left_semi")
    return live_stays(live, STAY_COLUMNS)


def unit_month_totals(bookings: DataFrame, units: DataFrame, property_id: int | None = None,
                      years: tuple[int, int] | None = None) -> DataFrame:
    """Per (unit, year, month) with nights: nights_booked and the exact revenue sum.

    Output: property_id, unit_id, unit_label, year, month, nights_booked,
    days_in_month, revenue_exact (decimal).  Units missing from ``units`` drop out.
    """
    stays = _stays_for(bookings, units, property_id, years)
    pieces = stay_months(stays, years)
    totals = (pieces.groupBy("unit_id", "year", "month", "month_start")
              .agg(F.sum("nights_in_month").alias("nights_booked"),
                   F.sum("revenue_share").alias("revenue_exact")))
    return (totals.join(units.select("unit_id", "property_id", "unit_label"), "unit_id")
            .select("property_id", "unit_id", "unit_label", "year", "month",
                    F.col("nights_booked").cast("bigint").alias("nights_booked"),
                    days_in_month(F.col("month_start")).alias("days_in_month"),
                    "revenue_exact"))


def unit_month_report_table(bookings: DataFrame, units: DataFrame) -> DataFrame:
    """The stored reporting table: unrounded occupancy and exact revenue per unit-month."""
    t = unit_month_totals(bookings, units)
    return t.select(
        "property_id", "unit_id", "year", "month", "nights_booked", "days_in_month",
        (F.col("nights_booked") / F.col("days_in_month") * 100).alias("occupancy_pct"),
        F.col("revenue_exact").cast("decimal(38,10)").alias("revenue"))


def _occupancy_rounded():
    exact = F.col("nights_booked").cast("decimal(20,0)") * 100 / F.col("days_in_month")
    return F.round(exact, 1).cast("decimal(10,1)").alias("occupancy_pct")


def revenue_cents(exact):
    """Exact revenue rounded half away from zero to cents.

    The shares are exact to 20 decimals; rounding first to 12 places removes
    that residue so an exact half-cent total rounds up, not down.
    """
    return F.round(F.round(exact, 12), 2).cast("decimal(20,2)")


def _report_order(df: DataFrame) -> DataFrame:
    return df.orderBy("year", "month", "unit_label", "unit_id")


def occupancy_report(bookings: DataFrame, units: DataFrame, property_id: int | None = None,
                     year: int | None = None) -> DataFrame:
    """Booked nights and occupancy % (one decimal) per unit and month."""
    years = (year, year) if year is not None else None
    t = unit_month_totals(bookings, units, property_id, years)
    return _report_order(t.select("unit_id", "unit_label", "year", "month", "nights_booked",
                                  "days_in_month", _occupancy_rounded()))


def revenue_report(bookings: DataFrame, units: DataFrame, property_id: int | None = None,
                   year: int | None = None) -> DataFrame:
    """Prorated revenue per unit and month, rounded to cents after summing."""
    years = (year, year) if year is not None else None
    t = unit_month_totals(bookings, units, property_id, years)
    return _report_order(t.select("unit_id", "unit_label", "year", "month",
                                  revenue_cents(F.col("revenue_exact")).alias("revenue")))


def two_year_report(bookings: DataFrame, units: DataFrame, as_of_year: int,
                    property_id: int | None = None) -> DataFrame:
    """Occupancy and revenue for the as-of year and the next, in one pass.

    Both measures share their groups, so one aggregate serves them instead of
    a union of two reports.
    """
    t = unit_month_totals(bookings, units, property_id, (as_of_year, as_of_year + 1))
    return _report_order(t.select("unit_id", "unit_label", "year", "month", "nights_booked",
                                  "days_in_month", _occupancy_rounded(),
                                  revenue_cents(F.col("revenue_exact")).alias("revenue")))


def _property_months(bookings: DataFrame, units: DataFrame) -> DataFrame:
    t = unit_month_totals(bookings, units)
    per_property = (t.groupBy("property_id", "year", "month", "days_in_month")
                    .agg(F.sum("nights_booked").alias("nights_booked"),
                         F.sum("revenue_exact").alias("revenue_exact")))
    unit_counts = units.groupBy("property_id").agg(F.count(F.lit(1)).alias("unit_count"))
    return (per_property.join(unit_counts, "property_id")
            .withColumn("available_nights", F.col("unit_count") * F.col("days_in_month")))


def occupancy_by_property_month(bookings: DataFrame, units: DataFrame) -> DataFrame:
    """Booked nights over the nights all the property's units could offer."""
    p = _property_months(bookings, units)
    return p.select("property_id", "year", "month", "nights_booked", "unit_count",
                    F.col("available_nights").cast("bigint").alias("available_nights"),
                    (F.col("nights_booked") / F.col("available_nights") * 100).alias("occupancy_pct"))


def revenue_by_property_month(bookings: DataFrame, units: DataFrame) -> DataFrame:
    """Prorated revenue per property and month, and revenue per available night."""
    p = _property_months(bookings, units)
    per_night = F.col("revenue_exact") / F.col("available_nights")
    return p.select("property_id", "year", "month",
                    revenue_cents(F.col("revenue_exact")).alias("revenue"),
                    revenue_cents(per_night).alias("revenue_per_available_night"))
