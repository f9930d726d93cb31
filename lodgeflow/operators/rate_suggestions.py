"""Suggesting nightly rates for nights that have none.

A unit's rates are read as its own level times a season and a weekday that all units share.  Levels, seasons and weekdays are
medians of what the other two leave over, worked out in turn, so a few mistyped rates don't matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import cut_lineage

ROUNDS = 3
WEEKS, WEEKDAYS = 53, 7


def _middle(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 2000)


def _effect(effects: list[float], position: Column) -> Column:
    return F.get(F.array(*map(F.lit, effects)), position)


def _week(day: Column) -> Column:
    return F.floor((F.dayofyear(day) - 1) / 7).cast("int")


def learn_rates(rates: DataFrame) -> tuple[DataFrame, list[float], list[float]]:
    """Per unit its ``level``, and the effects of the weeks of the year and of the weekdays, all as natural logarithms.

    Only the effects, 60 numbers, pass through the driver.  A week or weekday without any rate has no effect.
    """
    newest = rates.groupBy("unit_id", "rate_date").agg(F.max_by("nightly_rate", "rate_id").alias("rate")).filter("rate > 0")
    known = cut_lineage(newest.select("unit_id", F.log(F.col("rate").cast("double")).alias("log"), _week(F.col("rate_date")).alias("week"),
                                      F.weekday("rate_date").alias("weekday")))
    effects = {"week": [0.0] * WEEKS, "weekday": [0.0] * WEEKDAYS}

    def left_over(*names: str) -> Column:
        value = F.col("log")
        for name in names:
            value = value - _effect(effects[name], F.col(name))
        return value

    def levels() -> DataFrame:
        return known.groupBy("unit_id").agg(_middle(left_over("week", "weekday")).alias("level"))

    for _ in range(ROUNDS):
        levelled = known.join(levels(), "unit_id")
        for name, other in (("weekday", "week"), ("week", "weekday")):
            for row in levelled.groupBy(name).agg(_middle(left_over(other) - F.col("level")).alias("effect")).collect():
                effects[name][row[name]] = row["effect"]
    return levels(), effects["week"], effects["weekday"]


def suggest_missing_rates(rates: DataFrame, units: DataFrame, start: dt.date, end: dt.date, otherwise: float = 100.0) -> DataFrame:
    """A ``suggested_rate`` for every active unit and day from ``start`` to ``end`` without a rate above 0.

    A unit that never had a rate takes the usual level of its property, else that of all units, else ``otherwise``.
    """
    levels, weeks, weekdays = learn_rates(rates)
    known = units.select("unit_id", "property_id", "is_active").join(levels, "unit_id", "left")
    of_property = known.groupBy("property_id").agg(_middle(F.col("level")).alias("property_level"))
    overall = known.select(_middle(F.col("level"))).first()[0]
    usual = F.coalesce("level", "property_level", F.lit(overall), F.log(F.lit(otherwise)))
    nights = known.filter("is_active").join(of_property, "property_id").select(
        "unit_id", usual.alias("level"), F.explode(F.sequence(F.lit(start), F.lit(end))).alias("rate_date"))
    priced = rates.filter((F.col("nightly_rate") > 0) & F.col("rate_date").between(F.lit(start), F.lit(end)))
    missing = nights.join(priced.select("unit_id", "rate_date"), ["unit_id", "rate_date"], "left_anti")
    suggested = F.exp(F.col("level") + _effect(weeks, _week(F.col("rate_date"))) + _effect(weekdays, F.weekday("rate_date")))
    return missing.select("unit_id", "rate_date", F.greatest(F.round(suggested, 2), F.lit(0.01)).cast("decimal(10,2)").alias("suggested_rate"))
