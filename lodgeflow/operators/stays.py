"""Stays and their nights.

A stay covers the half-open nights ``[check_in, check_out)``.  Stored bookings
may repeat exactly (copies share ``booking_id``), so every operator counts a
booking once.  Two expansions are offered:

* ``booking_nights`` -- one row per night, when the night itself is the grain.
* ``stay_months``    -- one row per stay and calendar month it touches, with the
  number of nights in that month.  Monthly reports use this one: a 200-night
  stay becomes 7 rows instead of 200, and the arithmetic stays exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact scale for per-stay revenue shares before they are summed; Spark keeps
# decimal arithmetic exact up to 38 digits.
SHARE_TYPE = "decimal(30,12)"


def distinct_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per booking_id (stored copies are identical)."""
    if columns is not None:
        keep = ["booking_id"] + [c for c in columns if c != "booking_id"]
        bookings = bookings.select(*keep)
    return bookings.dropDuplicates(["booking_id"])


def live_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bookings not soft-deleted, once each."""
    return distinct_bookings(bookings.filter(~F.col("is_deleted")), columns)


def live_stays(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Live bookings that cover at least one night, once each."""
    return live_bookings(bookings.filter(F.col("check_out") > F.col("check_in")), columns)


def stay_nights(check_in: Column, check_out: Column) -> Column:
    return F.datediff(check_out, check_in)


def explode_nights(stays: DataFrame, night_col: str = "night_date") -> DataFrame:
    """One row per night of each stay (stays must have check_out > check_in)."""
    return stays.withColumn(
        night_col,
        F.explode(F.sequence(F.col("check_in"), F.date_sub(F.col("check_out"), 1))))


def booking_nights(bookings: DataFrame) -> DataFrame:
    """One row per night of each live booking, with its even share of the price.

    ``prorated_revenue = coalesce(total_price, 0) / nights``; a NULL price earns
    nothing but still occupies the night.  Stays of any length expand.
    """
    stays = live_stays(bookings, ["unit_id", "check_in", "check_out", "total_price"])
    nights = stay_nights(F.col("check_in"), F.col("check_out"))
    share = (F.coalesce(F.col("total_price"), F.lit(0).cast("decimal(10,2)")) / nights)
    return (explode_nights(stays)
            .select("booking_id", "unit_id", "night_date",
                    share.cast("decimal(38,10)").alias("prorated_revenue")))


def stay_months(stays: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """One row per stay and calendar month it has nights in.

    Adds ``month_start``, ``year``, ``month``, ``nights_in_month`` and
    ``revenue_share`` (the stay's price times nights in the month over its
    nights, exact to 20 decimals).  ``stays`` needs unit_id, check_in,
    check_out, total_price and check_out > check_in.  With ``years`` (first,
    last) only months of those years are produced, and stays outside them are
    filtered before the expansion so the filter reaches the scan.
    """
    if years is not None:
        first = F.lit(dt.date(years[0], 1, 1))
        end = F.lit(dt.date(years[1] + 1, 1, 1))
        stays = stays.filter((F.col("check_out") > first) & (F.col("check_in") < end))
    month_start = F.explode(F.sequence(F.trunc("check_in", "month"),
                                       F.trunc(F.date_sub(F.col("check_out"), 1), "month"),
                                       F.expr("INTERVAL 1 MONTH")))
    out = stays.withColumn("month_start", month_start)
    if years is not None:
        out = out.filter(F.year("month_start").between(years[0], years[1]))
    nights_in_month = F.datediff(F.least(F.col("check_out"), F.add_months(F.col("month_start"), 1)),
                                 F.greatest(F.col("check_in"), F.col("month_start")))
    total_nights = stay_nights(F.col("check_in"), F.col("check_out"))
    price = F.coalesce(F.col("total_price"), F.lit(0).cast("decimal(10,2)"))
    share = (price * nights_in_month).cast(SHARE_TYPE) / total_nights
    return (out.withColumn("nights_in_month", nights_in_month)
               .withColumn("revenue_share", share)
               .withColumn("year", F.year("month_start"))
               .withColumn("month", F.month("month_start")))
