"""How far a property can be overbooked, given how often stays are cancelled."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.cancellations import day_start, with_channel
from lodgeflow.operators.stays import distinct_bookings


def chances_of_remaining(stays: int, cancelled: float, most: int) -> np.ndarray:
    """The chance that 0, 1, ... ``most`` of so many stays remain, if each is cancelled with the same chance."""
    if not 0 < cancelled < 1:
        remaining = 0 if cancelled else stays
        return (np.arange(most + 1) == remaining).astype(float)
    k = np.arange(1, min(stays, most) + 1)
    steps = np.log((stays - k + 1) / k) + np.log((1 - cancelled) / cancelled)
    chances = np.exp(np.concatenate([[0.0], np.cumsum(steps)]) + stays * np.log(cancelled))
    return np.pad(chances, (0, most + 1 - len(chances)))


def most_extra_stays(units: int, stays: list[tuple[int, float]], extra_cancelled: float, risk: float) -> int | None:
    """The most further stays with which more than ``units`` stays remain with a chance of at most ``risk``.

    ``stays`` lists how many there are with which chance of being cancelled.  Only outcomes of up to ``units`` remaining
    stays are kept, so the work is bounded by the units.  None if any number of further stays will do.
    """
    fits = np.zeros(units + 1)
    fits[0] = 1.0
    for n, cancelled in stays:
        fits = np.convolve(fits, chances_of_remaining(n, cancelled, units))[:units + 1]
    risk += 1e-12  # sums of chances are not exact
    if 1 - fits.sum() > risk:
        return 0
    if extra_cancelled >= 1:
        return None
    extra = 0
    while True:
        fits = fits * extra_cancelled + np.concatenate([[0.0], fits[:-1]]) * (1 - extra_cancelled)
        if 1 - fits.sum() > risk:
            return extra
        extra += 1


def overbooking_limits(bookings: DataFrame, units: DataFrame, terms: DataFrame, as_of: dt.date, risk: float = 0.1) -> DataFrame:
    """Per property and coming night with a standing stay: ``units``, ``standing_stays``, ``extra_stays``, ``expected_cancelled``.

    Each standing stay is cancelled with the share seen in its channel among stays that have arrived, each further one with the
    share over all channels.  ``extra_stays`` is null if every stay was cancelled so far, since then any number will do.
    """
    made = bookings.filter((F.col("created_at") < day_start(as_of)) & (F.col("check_out") > F.col("check_in")))
    stays = distinct_bookings(made, ["unit_id", "check_in", "check_out", "is_deleted", "modified_at"]) \
        .join(units.select("unit_id", "property_id"), "unit_id")
    cancelled = F.col("is_deleted") & F.coalesce(F.col("modified_at") < day_start(as_of), F.lit(True))
    stays = with_channel(stays.withColumn("cancelled", cancelled), terms)
    arrived = stays.filter(F.col("check_in") < F.lit(as_of))
    share = F.avg(F.col("cancelled").cast("double"))
    shares = arrived.groupBy("channel").agg(share.alias("chance"))
    overall = arrived.agg(share).first()[0] or 0.0
    coming = stays.filter(~F.col("cancelled") & (F.col("check_out") > F.lit(as_of)))
    nights = F.explode(F.sequence(F.greatest(F.col("check_in"), F.lit(as_of)), F.date_sub("check_out", 1)))
    # stays of one channel are alike, so a night is told by a count per channel
    counts = coming.select("property_id", "channel", nights.alias("night")).groupBy("property_id", "night", "channel") \
        .agg(F.count("*").alias("n")).join(shares, "channel", "left").fillna(0.0, ["chance"])
    rooms = units.groupBy("property_id").agg(F.count_if("is_active").alias("units"))
    told = counts.groupBy("property_id", "night").agg(
        F.sum("n").alias("standing_stays"), F.sort_array(F.collect_list(F.struct("chance", "n"))).alias("stays")) \
        .join(rooms, "property_id").select("property_id", "night", "units", "standing_stays", "stays")

    def run(batches):
        for batch in batches:
            extra, expected = [], []
            for n_units, of_night in zip(batch.column(2).to_pylist(), batch.column(4).to_pylist(), strict=True):
                groups = [(s["n"], s["chance"]) for s in of_night]
                extra.append(most_extra_stays(n_units, groups, overall, risk))
                expected.append(sum(n * chance for n, chance in groups))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(extra, pa.int64()), pa.array(expected, pa.float64())],
                                             names=["property_id", "night", "units", "standing_stays", "extra_stays",
                                                    "expected_cancelled"])

    return told.mapInArrow(run, "property_id long, night date, units long, standing_stays long, extra_stays long, "
                                "expected_cancelled double")
