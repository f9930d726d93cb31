"""Properties of the stay expansion and the reports, over generated stays."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.operators import reports, stays
from tests import rows

STAY = st.tuples(st.integers(1, 4), st.dates(dt.date(2024, 11, 1), dt.date(2026, 2, 28)),
                 st.integers(-2, 230), st.one_of(st.none(), st.decimals("0", "99999.99", places=2)),
                 st.booleans())


def _frame(spark, generated):
    made = [rows.booking(f"g{i}", unit, start, start + dt.timedelta(days=n), None if price is None else str(price),
                         deleted=deleted)
            for i, (unit, start, n, price, deleted) in enumerate(generated)]
    # a stored copy of the first stay, as exported tables may hold
    made.append(made[0])
    return spark.createDataFrame(made, rows.BOOKINGS_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STAY, min_size=1, max_size=25))
def test_nights_and_shares_add_up(spark, generated):
    b = _frame(spark, generated)
    live = [(f"g{i}", n, price) for i, (_, _, n, price, deleted) in enumerate(generated) if not deleted and n > 0]
    nights = stays.booking_nights(b)
    per = {r.booking_id: (r.n, r.s) for r in nights.groupBy("booking_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("prorated_revenue").alias("s")).collect()}
    assert set(per) == {bid for bid, _, _ in live}
    for bid, n, price in live:
        assert per[bid][0] == n
        assert abs(per[bid][1] - (price or Decimal(0))) <= Decimal(n) * Decimal("1e-10")
    totals = reports.unit_month_totals(b, rows.units(spark)).agg(
        F.sum("nights_booked").alias("n"), F.sum("revenue_exact").alias("r")).collect()[0]
    assert (totals.n or 0) == sum(n for _, n, _ in live)
    assert abs((totals.r or Decimal(0)) - sum((p or Decimal(0)) for _, _, p in live)) < Decimal("1e-12")


def test_reports_ignore_session_time_zone(spark, sf_small):
    from lodgeflow.plans import audit, reporting
    before = sorted(reporting.revenue_report(spark, sf_small).collect())
    hours = sorted(audit.actor_activity(spark, sf_small).collect())
    breaks = sorted(audit.audit_chain_breaks(spark, sf_small).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(reporting.revenue_report(spark, sf_small).collect()) == before
        assert sorted(audit.actor_activity(spark, sf_small).collect()) == hours
        assert sorted(audit.audit_chain_breaks(spark, sf_small).collect()) == breaks
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_survive_repartitioning(spark, sf_small):
    b = spark.read.parquet(f"{sf_small}/bookings.parquet")
    u = spark.read.parquet(f"{sf_small}/rental_units.parquet")
    base = sorted(reports.occupancy_report(b, u).collect())
    shuffled = b.repartition(13, "check_in").withColumn("_r", F.rand(3)).orderBy("_r").drop("_r")
    assert sorted(reports.occupancy_report(shuffled, u).collect()) == base


def test_zone_free_micros(spark):
    from lodgeflow.functions.dates import ntz_micros
    df = spark.createDataFrame([(dt.datetime(2026, 11, 1, 1, 30, 0, 123456),), (dt.datetime(1999, 12, 31, 23, 59, 59),)],
                               "t timestamp_ntz")
    want = [r[0] for r in df.select(F.unix_micros(F.col("t").cast("timestamp"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(ntz_micros(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
