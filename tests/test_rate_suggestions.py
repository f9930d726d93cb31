"""Suggested rates: complete, and close to rates that were taken out."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeflow.operators import rate_suggestions
from tests import rows

START, END = dt.date(2025, 7, 1), dt.date(2026, 6, 30)


def test_suggestions_come_close_to_rates_taken_out(spark, sf_mid):
    rates, units = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("rates", "rental_units"))
    month = F.concat_ws("-", "unit_id", F.date_format("rate_date", "yyyy-MM"))
    out = F.col("rate_date").between(START, END) & (F.crc32(month.cast("binary")) % 5 == 0)
    left = rates.filter(~out)
    got = rate_suggestions.suggest_missing_rates(left, units, START, END)
    taken = rates.filter(out & (F.col("nightly_rate") > 0)).join(got, ["unit_id", "rate_date"])
    n, close = taken.agg(F.count("*"), F.count_if(F.abs(F.col("suggested_rate") / F.col("nightly_rate") - 1) <= 0.05)).first()
    assert n > 100 and close / n > 0.6, (n, close)
    have = left.filter((F.col("nightly_rate") > 0) & F.col("rate_date").between(START, END)).select("unit_id", "rate_date").distinct()
    active = units.filter("is_active")
    assert got.count() == active.count() * 365 - have.join(active, "unit_id", "left_semi").count()
    assert got.filter("suggested_rate is null or suggested_rate <= 0").count() == 0


def test_units_without_rates(spark):
    rates = spark.createDataFrame([(1, 1, START, Decimal(80), "x", rows.TS)], rows.RATES_SCHEMA)
    got = rate_suggestions.suggest_missing_rates(rates, rows.units(spark), START, START).collect()
    assert {r["unit_id"]: r["suggested_rate"] for r in got} == {2: Decimal(80), 3: Decimal(80)}
    got = rate_suggestions.suggest_missing_rates(rates.limit(0), rows.units(spark), START, START).collect()
    assert {r["suggested_rate"] for r in got} == {Decimal(100)} and len(got) == 3
