"""Stored rates that look like typing or import mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unusual_rates(rates: DataFrame, times_spread: int = 5, least_rates: int = 10) -> DataFrame:
    """Rates that differ from what the unit usually costs on that weekday by over ``times_spread`` times the usual difference.

    ``usual_rate`` is the median of the unit's rates above 0 on that weekday, ``spread`` the median of their distances from it;
    fewer than ``least_rates`` of them say too little.  Both medians come from counts per different value, which tasks
    combine, and are worked out in whole fractions of a cent, so they are exact.
    """
    group = ["unit_id", "weekday"]
    priced = rates.select("rate_id", "unit_id", "rate_date", "nightly_rate", F.weekday("rate_date").alias("weekday"),
                          (F.col("nightly_rate") * 100).cast("long").alias("cents"))
    above = priced.filter("cents > 0")
    half_cents = (2 * F.percentile("cents", F.lit(0.5))).cast("long")
    usual = above.groupBy(*group).agg(half_cents.alias("usual"), F.count("*").alias("n")) \
        .filter(F.col("n") >= least_rates).drop("n")
    distance = F.abs(2 * F.col("cents") - F.col("usual"))
    spread = above.join(usual, group).groupBy(*group).agg(
        F.max("usual").alias("usual"), (2 * F.percentile(distance, F.lit(0.5))).cast("long").alias("spread"))
    return priced.join(spread, group).filter(2 * distance > times_spread * F.col("spread")).select(
        "rate_id", "unit_id", "rate_date", "nightly_rate", (F.col("usual").cast("decimal(20,0)") / 200).cast("decimal(12,3)").alias("usual_rate"),
        (F.col("spread").cast("decimal(20,0)") / 400).cast("decimal(13,4)").alias("spread"))


UNUSUAL_RATES_SQL = """
WITH r AS (SELECT *, dayofweek(rate_date) AS weekday, CAST(nightly_rate * 100 AS BIGINT) AS cents FROM rates),
m AS (SELECT unit_id, weekday, median(cents) AS usual FROM r WHERE cents > 0 GROUP BY ALL HAVING count(*) >= 10),
s AS (SELECT unit_id, weekday, any_value(usual) AS usual, median(abs(cents - usual)) AS spread
      FROM r JOIN m USING (unit_id, weekday) WHERE cents > 0 GROUP BY ALL)
SELECT rate_id, unit_id, rate_date, nightly_rate, CAST(usual / 100 AS DECIMAL(12,3)) AS usual_rate,
       CAST(s.spread / 100 AS DECIMAL(13,4)) AS spread
FROM r JOIN s USING (unit_id, weekday) WHERE abs(cents - usual) > 5 * s.spread
"""
