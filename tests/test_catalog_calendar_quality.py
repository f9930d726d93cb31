"""Calendar, rate template, catalog loading and table checks."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import calendar, catalog, quality
from lodgeflow.plans import catalog as jobs
from tests import rows
from tests.oracle import assert_same_rows


def test_calendar_worked_example(spark):
    cal = calendar.availability_calendar(rows.units(spark), rows.bookings(spark), rows.rates(spark),
                                         dt.date(2026, 1, 15))
    assert cal.count() == 3 * 365
    got = {(r.unit_id, r.day): r for r in cal.filter("unit_id = 1").collect()}
    d = dt.date
    assert got[(1, d(2026, 2, 1))].booking_id == "b1" and not got[(1, d(2026, 2, 1))].is_arrival
    assert got[(1, d(2026, 2, 2))].booking_id == "b2" and not got[(1, d(2026, 2, 2))].is_arrival
    assert got[(1, d(2026, 2, 3))].booking_id is None
    arrival = got[(1, d(2026, 1, 30))]
    assert arrival.is_arrival and arrival.first_name == "Ann" and arrival.shown_price == Decimal("350")
    assert got[(1, d(2026, 1, 15))].is_today and got[(1, d(2026, 1, 15))].weekday == 4
    vacant = {(r.unit_id, r.day): r.shown_rate for r in cal.filter("unit_id = 2").collect()}
    assert vacant[(2, d(2026, 2, 9))] is None


def test_calendar_matches_sql(spark, sf_mid):
    assert_same_rows(jobs.availability_calendar(spark, sf_mid), calendar.AVAILABILITY_CALENDAR_SQL, sf_mid)


def test_template_matches_sql(spark, sf_mid):
    assert_same_rows(jobs.export_rate_templates(spark, sf_mid), calendar.RATE_TEMPLATE_SQL, sf_mid)


def test_template_rejects_reversed_range(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.export_rate_templates(spark, sf_small, start=dt.date(2025, 2, 1), end=dt.date(2025, 1, 1))


def test_seed_twice_is_a_no_op(spark, sf_small, scratch_dir):
    props = spark.read.parquet(f"{sf_small}/lodging_properties.parquet")
    units = spark.read.parquet(f"{sf_small}/rental_units.parquet")
    incoming = (units.join(props, "property_id").select("short_code", "name",
                                                          F.concat("unit_label", F.lit("-N")).alias("unit_label"))
                .unionByName(spark.createDataFrame([("NEW-1", "New Inn", "1"), ("NEW-1", "New Inn", "1")],
                                                   "short_code string, name string, unit_label string")))
    now = dt.datetime(2026, 1, 1)
    once = catalog.seed_catalog(props, units, incoming, now)
    twice = catalog.seed_catalog(once.properties, once.units, incoming, now)
    assert sorted(twice.units.collect()) == sorted(once.units.collect())
    assert sorted(twice.properties.collect()) == sorted(once.properties.collect())
    assert once.units.count() == 2 * units.count() + 1
    assert once.units.select("unit_id").distinct().count() == once.units.count()
    assert once.properties.filter("short_code = 'NEW-1'").count() == 1


def test_validation_matches_sql(spark, sf_mid):
    assert_same_rows(jobs.validate_stored_tables(spark, sf_mid), quality.VALIDATE_STORED_TABLES_SQL, sf_mid)


def test_validation_quarantine(spark, sf_small, scratch_dir):
    violations = jobs.validate_stored_tables(spark, sf_small, out_dir=scratch_dir)
    assert violations.count() > 0
    b = spark.read.parquet(f"{sf_small}/bookings.parquet")
    clean = spark.read.parquet(f"{scratch_dir}/clean/bookings")
    bad = spark.read.parquet(f"{scratch_dir}/quarantine/bookings")
    assert clean.count() + bad.count() == b.count()
    assert clean.filter("check_out <= check_in").count() == 0


def test_template_files_named_per_property(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "named")
    rows_ = jobs.export_rate_templates(spark, sf_small, start=dt.date(2025, 3, 1), end=dt.date(2025, 3, 7),
                                       out_dir=out)
    codes = {r.short_code for r in rows_.select("short_code").distinct().collect()}
    files = {f for f in os.listdir(out) if f.endswith(".csv")}
    assert files == {f"{c}-rates-2025-03-01-to-2025-03-07.csv" for c in codes}
    assert not [d for d in os.listdir(out) if d.startswith("short_code=")]
    first = sorted(files)[0]
    with open(os.path.join(out, first), encoding="utf-8") as f:
        assert f.readline() == "Unit,Date,Rate\n"
