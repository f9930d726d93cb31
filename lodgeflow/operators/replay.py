"""Replaying rate changes and booking requests together, in time order.

Range requests, bulk rate rows and booking requests are merged into one
sequence ordered by change time (rate changes before booking requests at the
same instant, then seq), and each takes its places in it.  Each created or
edited booking is priced by the rates standing at its moment: for every night
of the stay, the last accepted rate change on that (unit, night) before the
request, or the stored rates if none.  That lookup is an as-of join over the
union of rate changes and the nights being priced, so it scales with the
number of cells touched, never with pairs of changes and requests; a much
changed cell is split by ranges of places (``previous_in_group``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import ntz_micros
from lodgeflow.operators import booking_changes, rate_changes
from lodgeflow.operators.audit_trail import number_changes
from lodgeflow.operators.ordering import previous_in_group, running_sums
from lodgeflow.operators.pricing import rate_days


class ReplayResult(NamedTuple):
    bookings: DataFrame
    rates: DataFrame
    audit: DataFrame  # of bookings and rates, one trail in time order
    rejects: DataFrame


def in_time_order(judged_ranges: DataFrame, judged_rows: DataFrame,
                  judged_bookings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three request tables with ``before``, the places taken by earlier requests of all three.

    A range request takes one place per cell it touches, any other request one.
    """
    sources = [judged_ranges.withColumn("_size", F.coalesce("cells", F.lit(0))),
               judged_rows.withColumn("_size", F.lit(1)), judged_bookings.withColumn("_size", F.lit(1))]
    merged = None
    for rank, df in enumerate(sources):
        part = df.select(ntz_micros(F.col("changed_at")).alias("_t"), F.lit(rank).alias("_rank"), "seq",
                         F.col("_size").cast("bigint").alias("_size"))
        merged = part if merged is None else merged.unionByName(part)
    # _t is in microseconds: ranges of about 19 hours
    placed = running_sums(merged, [], ["_t", "_rank", "seq"], {"before": "_size"}, range_width=1 << 36)
    return tuple(df.drop("_size").join(placed.filter(F.col("_rank") == rank).select("seq", "before"), "seq")
                 for rank, df in enumerate(sources))


def price_at_request_time(judged_bookings: DataFrame, ops: DataFrame, rates: DataFrame) -> DataFrame:
    """Judged booking requests with ``total_price`` from the rates standing at their ``place``."""
    priced_kind = (F.col("verdict") == "ok") & F.col("method").isin("POST", "PUT")
    nights = judged_bookings.filter(priced_kind & (F.col("check_out") > F.col("check_in"))).select(
        "unit_id", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night_date"), "place", "seq",
        F.lit(None).cast("struct<op:string,rate:decimal(10,2)>").alias("change"))
    changes = ops.select("unit_id", F.col("rate_date").alias("night_date"), "place",
                         F.lit(None).cast("bigint").alias("seq"),
                         F.struct(F.col("op"), F.col("nightly_rate").alias("rate")).alias("change"))
    standing = (previous_in_group(nights.unionByName(changes), ["unit_id", "night_date"], ["place"], "change",
                                  "last_change", ignore_nulls=True)
                .filter(F.col("seq").isNotNull()))
    stored = rate_days(rates).select("unit_id", "night_date", "day_total")
    night_price = (F.when(F.col("last_change").isNull(), F.col("day_total"))
                   .when(F.col("last_change.op") == "set", F.col("last_change.rate")))
    per_request = (standing.join(stored, ["unit_id", "night_date"], "left")
                   .groupBy("seq").agg(F.sum(night_price).alias("auto_price")))
    return booking_changes.settle_price(judged_bookings.join(per_request, "seq", "left"))


def interleaved_change_replay(bookings: DataFrame, rates: DataFrame, judged_bookings: DataFrame,
                              judged_ranges: DataFrame, judged_rows: DataFrame, batch_id: str,
                              audit_log: DataFrame | None = None, materialize=None) -> ReplayResult:
    """Replay all three request streams; returns both tables, their audit rows and rejects.

    ``materialize`` (e.g. ``session.cut_lineage``) is applied to what several outputs read: the
    rate operations and the priced booking requests.
    """
    ranges, rows, booked = in_time_order(judged_ranges, judged_rows, judged_bookings)
    rows, booked = (df.withColumn("place", F.col("before") + 1) for df in (rows, booked))
    ops = rate_changes.range_cell_ops(ranges, "before").unionByName(rate_changes.row_cell_ops(rows, "place"))
    if materialize is not None:
        ops = materialize(ops)
    result = booking_changes.apply_booking_requests(bookings, booked, None, batch_id,
                                                    priced=price_at_request_time(booked, ops, rates),
                                                    materialize=materialize)
    new_rates, rate_trail = rate_changes.apply_cell_ops(rates, ops)
    audit = number_changes(result.changes.drop("seq").unionByName(rate_trail), audit_log)
    rejects = (result.rejects.select(F.lit("booking_requests").alias("source"), "seq", "reason")
               .unionByName(judged_ranges.filter(F.col("verdict") != "ok")
                            .select(F.lit("range_requests").alias("source"), "seq", F.col("verdict").alias("reason")))
               .unionByName(judged_rows.filter(F.col("verdict") != "ok")
                            .select(F.lit("rate_rows").alias("source"), "seq", F.col("verdict").alias("reason"))))
    return ReplayResult(result.bookings, new_rates, audit, rejects)
