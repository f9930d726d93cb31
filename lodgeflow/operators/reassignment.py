"""Free units for stays that are booked twice.

First every unit keeps as many of its own stays as fit one after the other.  The others then ask for units of the
same property, in rounds: each asks for one of those that are free for it, and each unit takes the stays that fit.  A
unit only ever fills up, so a stay that finds none free is done.  Few rounds are needed, since all units choose at once.

What a unit chooses from is bounded by the calendar: of the stays that arrive on one day only the one leaving first
can matter.  A property with very many stays is therefore spread over its units and days, never gathered in one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.stays import live_stays
from lodgeflow.session import cut_lineage

STAY = ["booking_id", "check_in", "check_out"]


def fitting_stays(stays: DataFrame, unit_col: str) -> DataFrame:
    """Per unit, stays that follow each other without a shared night: ``unit``, ``booking_id``, ``check_in``, ``check_out``.

    Taking the stay that leaves first, then the next that arrives after it, and so on leaves out only stays
    that share a night with one taken.
    """
    first_to_leave = stays.groupBy(F.col(unit_col).alias("unit"), "check_in").agg(
        F.min(F.struct("check_out", "booking_id")).alias("s"))
    by_unit = first_to_leave.groupBy("unit").agg(F.array_sort(F.collect_list(
        F.struct("s.check_out", "s.booking_id", "check_in"))).alias("stays"))
    nothing = F.expr("named_struct('until', date'0001-01-01', "
                     "'taken', cast(array() as array<struct<check_out:date,booking_id:string,check_in:date>>))")
    taken = F.aggregate("stays", nothing, lambda done, s: F.when(s["check_in"] >= done["until"], F.struct(
        s["check_out"].alias("until"), F.concat(done["taken"], F.array(s)).alias("taken"))).otherwise(done),
        lambda done: done["taken"])
    return by_unit.select("unit", F.inline(taken)).select("unit", *STAY)


def free_units_by_night(taken: DataFrame, units: DataFrame, nights: DataFrame) -> DataFrame:
    """Per property and night: the units free then (``unit``), each with the day until which it stays free (null: for good).

    ``taken`` holds stays that never overlap on a unit, ``nights`` the first and last night to look at.
    """
    ends = taken.select("unit", F.col("check_out").alias("free_from"), "check_in")
    start = units.select("unit", F.lit(None).cast("date").alias("free_from"), F.lit(None).cast("date").alias("check_in"))
    following = Window.partitionBy("unit").orderBy(F.col("free_from").asc_nulls_first())
    runs = ends.unionByName(start).withColumn("until", F.lead("check_in").over(following))
    first, last = nights.first()
    from_night = F.greatest(F.coalesce("free_from", F.lit(first)), F.lit(first))
    to_night = F.least(F.coalesce(F.date_sub("until", 1), F.lit(last)), F.lit(last))
    return (runs.join(units, "unit").filter(from_night <= to_night)
            .select("property_id", "unit", "until", F.explode(F.sequence(from_night, to_night)).alias("check_in"))
            .groupBy("property_id", "check_in").agg(F.sort_array(F.collect_list(F.struct("unit", "until"))).alias("free")))


def reassign_double_bookings(bookings: DataFrame, units: DataFrame) -> DataFrame:
    """Per live stay on a known unit: its ``unit_id`` and ``assigned_unit_id``, so that no unit is booked twice.

    A stay keeps its unit unless another that keeps it shares a night; it then gets an active unit of the same property
    that is free on all its nights, or null where none is.  Stays that conflict with no other always keep their unit.
    """
    known = units.select("unit_id", "property_id")
    stays = cut_lineage(live_stays(bookings, ["unit_id", "check_in", "check_out"]).join(known, "unit_id"))
    taken = cut_lineage(fitting_stays(stays, "unit_id"))
    waiting = cut_lineage(stays.join(taken, "booking_id", "left_anti").select("property_id", *STAY))
    active = units.filter("is_active").select(F.col("unit_id").alias("unit"), "property_id")
    for turn in count():
        if waiting.isEmpty():
            break
        free = free_units_by_night(taken, active, waiting.agg(F.min("check_in"), F.max("check_in")))
        fits = F.filter("free", lambda u: u["until"].isNull() | (u["until"] >= F.col("check_out")))
        asking = waiting.join(free, ["property_id", "check_in"]).withColumn("free", fits).filter(F.size("free") > 0)
        # a different unit each turn, so that stays turned down together part ways
        choice = F.get("free", F.pmod(F.xxhash64("booking_id", F.lit(turn)), F.size("free")).cast("int"))["unit"]
        asking = cut_lineage(asking.select("property_id", *STAY, choice.alias("choice")))
        placed = cut_lineage(fitting_stays(asking, "choice"))
        taken = cut_lineage(taken.unionByName(placed))
        waiting = cut_lineage(asking.join(placed, "booking_id", "left_anti").drop("choice"))
    return stays.join(taken.select("booking_id", F.col("unit").alias("assigned_unit_id")), "booking_id", "left") \
        .select("booking_id", "unit_id", "assigned_unit_id")
