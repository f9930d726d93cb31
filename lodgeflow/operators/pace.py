"""Booking pace: what is on the books for the coming months, next to the same day a year earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.stays import distinct_bookings, stay_months

MONTHS = 12


def _on_the_books(at: Column) -> Column:
    """Whether a booking was made before ``at`` and not yet cancelled then."""
    return (F.col("created_at") < at) & (~F.col("is_deleted") | F.coalesce(F.col("modified_at") >= at, F.lit(False)))


def booking_pace(bookings: DataFrame, units: DataFrame, as_of: dt.date) -> DataFrame:
    """Per property and each of the 12 months from ``as_of``'s on: nights and revenue now and a year ago.

    ``nights_last_year`` counts what was booked a year before ``as_of`` for the same month of that
    year, ``final_last_year`` what that month came to.  A cancelled booking without a time of
    cancellation is never on the books.  Months without nights are there with zeros.
    """
    today = F.lit(as_of).cast("timestamp_ntz")
    a_year_ago = F.add_months(F.lit(as_of), -MONTHS).cast("timestamp_ntz")
    first = as_of.replace(day=1)
    last_year, end = F.add_months(F.lit(first), -MONTHS), F.add_months(F.lit(first), MONTHS)
    stays = distinct_bookings(
        bookings.filter((F.col("check_out") > F.col("check_in")) & (F.col("check_out") > last_year)
                        & (F.col("check_in") < end)),
        ["unit_id", "check_in", "check_out", "total_price", "is_deleted", "created_at", "modified_at"])
    pieces = stay_months(stays).filter((F.col("month_start") >= last_year) & (F.col("month_start") < end))
    now, was = F.col("month_start") >= F.lit(first), F.col("month_start") < F.lit(first)
    month = F.when(now, F.col("month_start")).otherwise(F.add_months("month_start", MONTHS))

    def total(what: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(what)))

    counted = {"nights_now": total("nights_in_month", now & _on_the_books(today)),
               "nights_last_year": total("nights_in_month", was & _on_the_books(a_year_ago)),
               "final_last_year": total("nights_in_month", was & _on_the_books(today))}
    earned = {"revenue_now": total("revenue_share", now & _on_the_books(today)),
              "revenue_last_year": total("revenue_share", was & _on_the_books(a_year_ago))}
    # by unit first, so that the join to the properties sees one row per unit and month
    per_unit = pieces.groupBy("unit_id", month.alias("month_start")).agg(
        *[c.alias(n) for n, c in (counted | earned).items()])
    totals = (per_unit.join(units.select("unit_id", "property_id"), "unit_id").groupBy("property_id", "month_start")
              .agg(*[F.sum(n).alias(n) for n in counted | earned]))
    months = F.sequence(F.lit(first), F.add_months(F.lit(first), MONTHS - 1), F.expr("INTERVAL 1 MONTH"))
    rows = units.select("property_id").distinct().withColumn("month_start", F.explode(months))
    return rows.join(totals, ["property_id", "month_start"], "left").select(
        "property_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counted],
        *[F.coalesce(F.round(F.round(n, 12), 2), F.lit(0)).cast("decimal(20,2)").alias(n) for n in earned])


BOOKING_PACE_SQL = """
WITH p AS (SELECT DATE '2025-07-01' AS as_of),
b AS (SELECT DISTINCT * FROM bookings WHERE check_out > check_in),
n AS (
    SELECT b.*, u.property_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night,
           CAST(CAST(coalesce(total_price, 0) * 100 AS HUGEINT) * 100000000000000000000 AS HUGEINT)
               // (check_out - check_in) AS share
    FROM b JOIN rental_units u USING (unit_id)
),
f AS (
    SELECT n.*, created_at < as_of AND (NOT is_deleted OR coalesce(modified_at >= as_of, false)) AS on_now,
           created_at < as_of - INTERVAL 1 YEAR
               AND (NOT is_deleted OR coalesce(modified_at >= as_of - INTERVAL 1 YEAR, false)) AS on_then
    FROM n, p
),
m AS (SELECT property_id, CAST(unnest(generate_series(as_of, as_of + INTERVAL 11 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m
      FROM (SELECT DISTINCT property_id FROM rental_units), p)
SELECT m.property_id, year(m) AS year, month(m) AS month,
       count(*) FILTER (WHERE on_now AND date_trunc('month', night) = m) AS nights_now,
       count(*) FILTER (WHERE on_then AND date_trunc('month', night) = m - INTERVAL 1 YEAR) AS nights_last_year,
       count(*) FILTER (WHERE on_now AND date_trunc('month', night) = m - INTERVAL 1 YEAR) AS final_last_year,
       CAST(round(coalesce(sum(share) FILTER (WHERE on_now AND date_trunc('month', night) = m), 0) / 1e20) / 100
            AS DECIMAL(20,2)) AS revenue_now,
       CAST(round(coalesce(sum(share) FILTER (WHERE on_then AND date_trunc('month', night) = m - INTERVAL 1 YEAR), 0)
                  / 1e20) / 100 AS DECIMAL(20,2)) AS revenue_last_year
FROM m LEFT JOIN f ON f.property_id = m.property_id
     AND date_trunc('month', night) IN (m, m - INTERVAL 1 YEAR)
GROUP BY ALL
"""
