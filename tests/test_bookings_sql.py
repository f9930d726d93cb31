"""Booking lists, prices and analytics against DuckDB reference SQL."""

import math

import pytest

from lodgeflow.operators import listings
from lodgeflow.operators import stay_analytics_sql as sa
from lodgeflow.plans import bookings as jobs
from tests.oracle import assert_same_rows, duck


def test_property_catalog_matches(spark, sf_mid):
    assert_same_rows(jobs.property_catalog(spark, sf_mid), listings.PROPERTY_CATALOG_SQL, sf_mid)


def test_approx_distinct_guests_within_error(spark, sf_mid):
    got = {(r.property_id, r.year, r.month): r.distinct_guests
           for r in jobs.approx_distinct_guests(spark, sf_mid).collect()}
    con = duck(sf_mid)
    want = {(p, y, m): n for p, y, m, n in con.execute(sa.APPROX_DISTINCT_GUESTS_SQL).fetchall()}
    assert set(got) == set(want)
    for key, exact in want.items():
        if exact < 50:
            assert got[key] == exact
        else:
            assert abs(got[key] - exact) <= 0.05 * exact


def test_approx_rate_quantiles_within_rank_error(spark, sf_mid):
    got = {(r.property_id, r.year, r.month): r for r in jobs.approx_rate_quantiles(spark, sf_mid).collect()}
    con = duck(sf_mid)
    groups = {}
    for p, y, m, rate in con.execute(
            "SELECT u.property_id, year(r.rate_date), month(r.rate_date), r.nightly_rate "
            "FROM rates r JOIN rental_units u USING (unit_id)").fetchall():
        groups.setdefault((p, y, m), []).append(rate)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.rate_count == n
        for q, est in ((0.5, row.p50_rate), (0.9, row.p90_rate)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} not in group {key}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
