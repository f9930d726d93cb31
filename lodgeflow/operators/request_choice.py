"""Which of several competing booking requests to accept, so that each unit earns the most."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.pricing import auto_prices
from lodgeflow.operators.stays import explode_nights, live_stays


def best_earning(check_in: list, check_out: list, cents: list[int]) -> list[int]:
    """Which stays, none sharing a night with another, earn the most together; they come in order of departure."""
    ends, totals, how = [], [0], []
    for start, end, price in zip(check_in, check_out, cents, strict=True):
        before = bisect_right(ends, start)  # so many stays have left when this one arrives
        taken = totals[before] + price > totals[-1]
        how.append(before if taken else None)
        totals.append(max(totals[before] + price, totals[-1]))
        ends.append(end)
    chosen, k = [], len(how)
    while k:
        k -= 1
        if how[k] is not None:
            chosen.append(k)
            k = how[k]
    return chosen


def best_request_set(judged: DataFrame, bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """New stays asked for that fit around the stored ones, with their ``price`` and whether they are ``accepted``.

    ``judged`` comes from ``judge_booking_requests``.  The accepted stays of a unit share no night and earn as much as any such
    set can.  Of requests for the same unit and dates only the dearest matters, so what is chosen from is bounded by the
    calendar; it is also split wherever no request spans two days, and only what really competes is weighed up.
    """
    asked = judged.filter("method = 'POST' and verdict = 'ok'")
    stays = asked.select(F.col("seq").alias("booking_id"), "unit_id", "check_in", "check_out")
    booked = explode_nights(live_stays(bookings, ["unit_id", "check_in", "check_out"])).select("unit_id", "night_date")
    taken = explode_nights(stays).join(booked, ["unit_id", "night_date"], "left_semi").select("booking_id").distinct()
    free = stays.join(taken, "booking_id", "left_anti")
    price = F.coalesce(F.when(F.col("is_admin"), F.col("override_price")), F.col("auto_price"), F.lit(0)).cast("decimal(20,2)")
    priced = free.join(auto_prices(free, rates), "booking_id").withColumnRenamed("booking_id", "seq") \
        .join(asked.select("seq", "is_admin", "override_price"), "seq") \
        .select("seq", "unit_id", "check_in", "check_out", price.alias("price"))

    dearest = priced.groupBy("unit_id", "check_in", "check_out").agg(F.min(F.struct(-F.col("price"), "seq")).alias("best")) \
        .select("unit_id", "check_in", "check_out", F.col("best.seq").alias("seq"),
                (-F.col("best.col1") * 100).cast("long").alias("cents")).filter("cents >= 0")
    # a new group begins where everyone before has left
    earlier = Window.partitionBy("unit_id").orderBy("check_in", "check_out")
    left = F.max("check_out").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    grouped = dearest.withColumn("begins", (F.coalesce(left <= F.col("check_in"), F.lit(True))).cast("int")) \
        .withColumn("part", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0))).drop("begins") \
        .withColumn("rivals", F.count("*").over(Window.partitionBy("unit_id", "part")))

    def choose(rivals: pd.DataFrame) -> pd.DataFrame:
        rivals = rivals.sort_values(["check_out", "check_in"])
        best = best_earning(*(rivals[c].tolist() for c in ("check_in", "check_out", "cents")))
        return rivals.iloc[best][["seq"]]

    alone = grouped.filter("rivals = 1").select("seq")
    accepted = grouped.filter("rivals > 1").groupBy("unit_id", "part").applyInPandas(choose, "seq long").union(alone)
    return priced.join(accepted.withColumn("accepted", F.lit(True)), "seq", "left").fillna(False, ["accepted"])
