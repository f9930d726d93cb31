"""What can still be sold: the cheapest free nights of each unit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.stays import explode_nights, live_stays
from lodgeflow.sources.tables import prune_rates


def cheapest_free_windows(units: DataFrame, bookings: DataFrame, rates: DataFrame, as_of: dt.date, nights: int = 3) -> DataFrame:
    """Per active unit: its cheapest run of ``nights`` free, priced nights from ``as_of`` on, the earliest if several cost the same.

    A night is priced by the newest of its rates, if that is above 0.  Units without such a run have no row.
    """
    coming = prune_rates(rates, as_of, None).filter(F.col("rate_date") >= F.lit(as_of))
    priced = coming.groupBy("unit_id", F.col("rate_date").alias("night_date")) \
        .agg(F.max_by("nightly_rate", "rate_id").alias("rate")).filter("rate > 0")
    stays = live_stays(bookings.filter(F.col("check_out") > F.lit(as_of)), ["unit_id", "check_in", "check_out"])
    booked = explode_nights(stays.withColumn("check_in", F.greatest("check_in", F.lit(as_of)))).select("unit_id", "night_date")
    active = units.filter("is_active").select("unit_id", "property_id")
    offered = priced.join(active, "unit_id").join(booked, ["unit_id", "night_date"], "left_anti") \
        .withColumn("day", F.datediff("night_date", F.lit(as_of)))
    # at most one row per unit and calendar day; a full frame has no gap
    run = Window.partitionBy("unit_id").orderBy("day").rangeBetween(0, nights - 1)
    runs = offered.withColumn("n", F.count("*").over(run)).withColumn("total", F.sum("rate").over(run)).filter(F.col("n") == nights)
    best = runs.groupBy("unit_id", "property_id").agg(F.min(F.struct("total", "night_date")).alias("best"))
    return best.select("unit_id", "property_id", F.col("best.night_date").alias("check_in"),
                       F.date_add("best.night_date", nights).alias("check_out"),
                       F.col("best.total").cast("decimal(20,2)").alias("total_price"))


CHEAPEST_FREE_WINDOWS_SQL = """
WITH shown AS (SELECT unit_id, rate_date, arg_max(nightly_rate, rate_id) AS rate FROM rates
               WHERE rate_date >= DATE '2025-07-01' GROUP BY ALL),
free AS (SELECT s.*, u.property_id FROM shown s JOIN rental_units u USING (unit_id)
         WHERE u.is_active AND s.rate > 0 AND NOT EXISTS (
             SELECT 1 FROM bookings b WHERE b.unit_id = s.unit_id AND NOT b.is_deleted
             AND s.rate_date >= b.check_in AND s.rate_date < b.check_out)),
runs AS (SELECT a.unit_id, a.property_id, a.rate_date AS check_in, a.rate + b.rate + c.rate AS total
         FROM free a JOIN free b ON b.unit_id = a.unit_id AND b.rate_date = a.rate_date + 1
         JOIN free c ON c.unit_id = a.unit_id AND c.rate_date = a.rate_date + 2)
SELECT unit_id, property_id, check_in, check_in + 3 AS check_out, CAST(total AS DECIMAL(20,2)) AS total_price
FROM runs QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY total, check_in) = 1
"""
