from decimal import Decimal

from lodgeflow.operators import reports, stays
from lodgeflow.operators.report_sql import (MONTHLY_OCCUPANCY_SQL, MONTHLY_REVENUE_SQL, NIGHT_SHARES_SQL,
                                            PROPERTY_OCCUPANCY_SQL, PROPERTY_REVENUE_SQL, TWO_YEAR_REPORT_SQL,
                                            UNIT_MONTH_REPORT_TABLE_SQL)
from lodgeflow.plans import reporting
from tests import rows
from tests.oracle import assert_same_rows


def test_worked_example_reports(spark):
    b, u = rows.bookings(spark), rows.units(spark)
    occ = {(r.unit_id, r.year, r.month): r for r in reports.occupancy_report(b, u).collect()}
    rev = {(r.unit_id, r.year, r.month): r.revenue for r in reports.revenue_report(b, u).collect()}
    expected = {
        (1, 2026, 1): (2, 31, "6.5", "233.33"), (1, 2026, 2): (3, 28, "10.7", "316.67"),
        (2, 2026, 2): (1, 28, "3.6", "0.00"), (2, 2026, 3): (2, 31, "6.5", "0.00"),
        (3, 2026, 12): (3, 31, "9.7", "50.01"), (3, 2027, 1): (3, 31, "9.7", "50.01"),
        (4, 2028, 2): (2, 29, "6.9", "80.00"),
    }
    assert set(occ) == set(expected)
    for key, (nights, days, pct, money) in expected.items():
        assert occ[key].nights_booked == nights
        assert occ[key].days_in_month == days
        assert occ[key].occupancy_pct == Decimal(pct)
        assert rev[key] == Decimal(money)


def test_report_order_and_filters(spark):
    b, u = rows.bookings(spark), rows.units(spark)
    got = [(r.year, r.month, r.unit_label) for r in reports.occupancy_report(b, u).collect()]
    assert got == sorted(got)
    only_2026 = reports.revenue_report(b, u, property_id=1, year=2026).collect()
    assert {r.year for r in only_2026} == {2026}
    assert len(only_2026) == 5


def test_nights_law(spark):
    b = rows.bookings(spark)
    nights = stays.booking_nights(b)
    per = {r.booking_id: (r.n, r.total) for r in
           nights.groupBy("booking_id").agg({"*": "count", "prorated_revenue": "sum"})
           .withColumnsRenamed({"count(1)": "n", "sum(prorated_revenue)": "total"}).collect()}
    assert per["b1"][0] == 3 and abs(per["b1"][1] - Decimal("350")) < Decimal("1e-9")
    assert "b5" not in per and "z0" not in per and "z1" not in per
    assert per["b4"] == (2, Decimal("0E-10"))


def test_reports_match_sql(spark, sf_mid):
    assert_same_rows(reporting.booking_nights(spark, sf_mid), NIGHT_SHARES_SQL, sf_mid)
    assert_same_rows(reporting.occupancy_report(spark, sf_mid), MONTHLY_OCCUPANCY_SQL, sf_mid)
    assert_same_rows(reporting.revenue_report(spark, sf_mid), MONTHLY_REVENUE_SQL, sf_mid)
    assert_same_rows(reporting.refresh_report_tables(spark, sf_mid), UNIT_MONTH_REPORT_TABLE_SQL,
                     sf_mid)
    assert_same_rows(reporting.two_year_report(spark, sf_mid), TWO_YEAR_REPORT_SQL, sf_mid)
    assert_same_rows(reporting.occupancy_by_property_month(spark, sf_mid), PROPERTY_OCCUPANCY_SQL, sf_mid)
    assert_same_rows(reporting.revenue_by_property_month(spark, sf_mid), PROPERTY_REVENUE_SQL, sf_mid)


def test_refresh_writes_tables(spark, sf_small, scratch_dir):
    import os
    table = reporting.refresh_report_tables(spark, sf_small, out_dir=scratch_dir)
    assert table.count() == spark.table("occupancy_by_unit_month").count()
    assert table.count() == spark.table("revenue_by_unit_month").count()
    assert spark.table("booking_nights").count() == reporting.booking_nights(spark, sf_small).count()
    assert any(d.startswith("year=") for d in os.listdir(os.path.join(scratch_dir, "revenue_by_unit_month")))
    assert sorted(table.collect()) == sorted(reporting.refresh_report_tables(spark, sf_small).collect())
