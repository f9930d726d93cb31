"""Partitioned layout: same answers, and date filters prune partitions."""

import contextlib
import datetime as dt
import io

from lodgeflow.plans import layout, reporting
from lodgeflow.plans.bookings import rates_in_window


def test_layout_keeps_results_and_prunes(spark, sf_small, scratch_dir):
    layout.organize_tables(spark, sf_small, scratch_dir)
    assert sorted(reporting.occupancy_report(spark, scratch_dir).collect()) == \
        sorted(reporting.occupancy_report(spark, sf_small).collect())
    df = rates_in_window(spark, scratch_dir, start=dt.date(2025, 3, 1), end=dt.date(2025, 3, 31))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.filter("rate_month = '2025-03'").explain("formatted")
    assert "PartitionFilters: [isnotnull(rate_month" in buf.getvalue()
    assert df.count() == rates_in_window(spark, sf_small, start=dt.date(2025, 3, 1),
                                         end=dt.date(2025, 3, 31)).count()


def test_year_report_prunes_later_arrivals(spark, sf_small, scratch_dir):
    layout.organize_tables(spark, sf_small, scratch_dir)
    df = reporting.revenue_report(spark, scratch_dir, year=2025)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "PartitionFilters: [isnotnull(check_in_year" in buf.getvalue()
    assert sorted(df.collect()) == sorted(reporting.revenue_report(spark, sf_small, year=2025).collect())
