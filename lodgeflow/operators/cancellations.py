"""When bookings are cancelled, by the channel they came through."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import folded
from lodgeflow.operators.stays import distinct_bookings

UNKNOWN_CHANNEL = "unknown"


def day_start(as_of: dt.date) -> Column:
    """The first moment of a day, as stored times are written."""
    return F.lit(as_of).cast("timestamp_ntz")


def with_channel(bookings: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``channel``: trimmed, in lower case; 'unknown' where it is blank or the booking has no terms."""
    channels = terms.select("booking_id", folded("channel").alias("channel"))
    return bookings.join(channels, "booking_id", "left").fillna(UNKNOWN_CHANNEL, ["channel"])


def cancellation_curve(bookings: DataFrame, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """Per channel and day since booking with a cancellation: ``at_risk``, ``cancelled`` and ``share_live``.

    ``share_live`` is the product-limit estimate of the share not yet cancelled.  A booking that is still open counts for
    as long as it was watched, until its arrival or ``as_of``.  Deleted bookings without a time of deletion, and those entered
    after arrival, say nothing about when guests cancel and are left out.
    """
    made = F.to_date("created_at")
    known = distinct_bookings(
        bookings.filter((F.col("created_at") < day_start(as_of)) & (F.col("check_in") >= made)
                        & ~(F.col("is_deleted") & F.col("modified_at").isNull())),
        ["check_in", "created_at", "is_deleted", "modified_at"])
    gone = (F.col("is_deleted") & (F.col("modified_at") < day_start(as_of)) & (F.to_date("modified_at") <= F.col("check_in")))
    watched_until = F.when(gone, F.to_date("modified_at")).otherwise(F.least(F.col("check_in"), F.lit(as_of)))
    watched = with_channel(known, terms).select(
        "channel", F.greatest(F.datediff(watched_until, made), F.lit(0)).alias("day"), F.coalesce(gone, F.lit(False)).alias("gone"))
    # from here on there is one row per channel and day, however many bookings there are
    days = watched.groupBy("channel", "day").agg(F.count("*").alias("n"), F.count_if("gone").alias("cancelled"))
    later = Window.partitionBy("channel").orderBy(F.desc("day"))
    counted = days.withColumn("at_risk", F.sum("n").over(later)).filter("cancelled > 0")
    stays_live = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.partitionBy("channel").orderBy("day"))
    return counted.select("channel", "day", "at_risk", "cancelled", stays_live.alias("share_live"))


CANCELLATION_CURVE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, check_in, created_at, is_deleted, modified_at FROM bookings
           WHERE created_at < TIMESTAMP '2025-07-01' AND check_in >= CAST(created_at AS DATE)
             AND NOT (is_deleted AND modified_at IS NULL)),
w AS (SELECT coalesce(nullif(lower(regexp_replace(t.channel, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS channel, b.*,
             coalesce(is_deleted AND modified_at < TIMESTAMP '2025-07-01' AND CAST(modified_at AS DATE) <= check_in, false) AS gone
      FROM b LEFT JOIN booking_terms t USING (booking_id)),
d AS (SELECT channel, gone, greatest(0, date_diff('day', CAST(created_at AS DATE),
             CASE WHEN gone THEN CAST(modified_at AS DATE) ELSE least(check_in, DATE '2025-07-01') END)) AS day FROM w),
c AS (SELECT channel, day, count(*) AS cancelled FROM d WHERE gone GROUP BY ALL),
r AS (SELECT c.*, (SELECT count(*) FROM d WHERE d.channel = c.channel AND d.day >= c.day) AS at_risk FROM c)
SELECT channel, CAST(day AS INTEGER) AS day, at_risk, cancelled,
       (SELECT product(1 - e.cancelled / e.at_risk) FROM r e WHERE e.channel = r.channel AND e.day <= r.day) AS share_live
FROM r
"""
