"""Rate changes on units whose ids are close to the largest possible ones."""

import datetime as dt
from decimal import Decimal

import pytest
from lodgeflow.plans import changes
from tests import rows
from tests.test_changes import ACTORS_SCHEMA, RANGE_SCHEMA, T

DAY = dt.date(2026, 5, 1)
UNITS = [2 ** 63 - 1 - 65536 * k for k in range(3)]  # equal remainders, the hardest to tell apart
ROWS_SCHEMA = "batch_id string, seq bigint, actor string, changed_at timestamp_ntz, unit_id bigint, date_raw string, rate double"
LOG_SCHEMA = ("audit_id bigint, entity_type string, entity_id string, action string, changed_by string, "
              "changed_at timestamp_ntz, old_values string, new_values string")
UPLOADS_SCHEMA = "file_name string, property_id bigint, unit_ids array<bigint>, uploaded_by string, uploaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    """Made-up tables: one stored rate, and requests for new ones on every unit."""
    folder, admin = str(tmp_path_factory.mktemp("large-ids")), "admin@x.test"
    tables = {
        "rental_units": ([(u, 1, str(u), True, T) for u in UNITS], rows.UNITS_SCHEMA),
        "rates": ([(7, UNITS[0], DAY, Decimal("50.00"), admin, T)], rows.RATES_SCHEMA),
        "actors": ([(admin, [("groups", ["lodging-admins"])])], ACTORS_SCHEMA),
        "rate_rows": ([("b", n, admin, T, u, "2026-05-01", 80.0) for n, u in enumerate(UNITS, 1)], ROWS_SCHEMA),
        "range_requests": ([(1, "POST", admin, T, UNITS, DAY, DAY + dt.timedelta(1), Decimal("80.00"))], RANGE_SCHEMA),
        "audit_log": ([(1, "Rate", "7", "Insert", admin, T, None, "{}")], LOG_SCHEMA),
        "sheet_uploads": ([("s.csv", 1, UNITS, admin, T)], UPLOADS_SCHEMA)}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _assert_new_ids(ids, n_cells):
    """One id a cell, the stored one among them and the others above it."""
    assert len(set(ids)) == len(ids) == n_cells and min(ids) == 7


def test_range_requests(spark, base_dir):
    _assert_new_ids([r.rate_id for r in changes.apply_rate_ranges(spark, base_dir).collect()], 6)


def test_bulk_rows(spark, base_dir):
    _assert_new_ids([r.rate_id for r in changes.import_rate_rows(spark, base_dir).collect()], 3)


def test_audit_rows_name_the_new_rates(spark, base_dir):
    ids = {str(r.rate_id) for r in changes.import_rate_rows(spark, base_dir).collect()}
    log = changes.audit_append(spark, base_dir)
    assert log.count() == 4 and {r.entity_id for r in log.collect()} == ids
