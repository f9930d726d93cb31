"""Erasing guests, repairing the audit log, pace, and monthly reports kept from the log."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from lodgeflow.operators import erasure, pace, rate_undo
from lodgeflow.plans import audit as audit_jobs
from lodgeflow.plans import reporting
from tests import rows
from tests.oracle import assert_same_rows

LOG_SCHEMA = ("audit_id long, entity_type string, entity_id string, action string, changed_by string, "
              "changed_at timestamp_ntz, old_values string, new_values string")
T = dt.datetime(2026, 1, 1)


def test_pace_matches_sql(spark, sf_mid):
    assert_same_rows(reporting.booking_pace(spark, sf_mid), pace.BOOKING_PACE_SQL, sf_mid)


def test_erasure(spark):
    # made-up guests; b1 ends in February, b6 in the next year, "gone" is not stored
    text = '{"id":"x","price":150.00,"firstName":"A \\"email\\": b","email" : "a@x.test","phone":null,"birthYear":1980}'
    log = spark.createDataFrame([(n, kind, name, "Update", "s", T, old, text) for n, (kind, name, old) in enumerate([
        ("Booking", "B1", "broken"), ("Booking", "b6", None), ("Booking", "gone", None), ("Rate", "b1", None)])], LOG_SCHEMA)
    once = erasure.erase_guest_data(rows.bookings(spark), log, dt.date(2026, 6, 1))
    found = {r.audit_id: r for r in once.audit_log.collect()}
    erased = {"id": "x", "price": 150.0, "firstName": "erased", "email": None, "phone": None, "birthYear": None}
    assert [json.loads(found[n].new_values) == erased for n in range(4)] == [True, False, True, False]
    assert found[1].new_values == found[3].new_values == text and found[0].old_values is None
    assert "150.00" in found[0].new_values
    names = {r.booking_id: r.first_name for r in once.bookings.collect()}
    assert names["b1"] == names["b5"] == "erased" and names["b6"] == "Ann"
    twice = erasure.erase_guest_data(once.bookings, once.audit_log, dt.date(2026, 6, 1))
    assert sorted(map(str, twice.audit_log.collect())) == sorted(map(str, once.audit_log.collect()))


def _months_of(log):
    last = {}
    for r in log:
        if r.entity_type == "Booking":
            key = r.entity_id.upper()
            last[key] = max(last.get(key, ((dt.datetime.min, -1), None, None)),
                            ((r.changed_at, r.audit_id), r.action, r.new_values or ""), key=lambda x: x[0])
    nights, revenue = defaultdict(int), defaultdict(Fraction)
    for _, action, text in last.values():
        try:
            p = json.loads(text, parse_float=str)
            start, end = (dt.date.fromisoformat(p[k][:10]) for k in ("checkin", "checkout"))
            unit = int(p["unitId"])
        except (ValueError, KeyError, TypeError):
            continue
        for n in range((end - start).days if action != "Delete" else 0):
            day = start + dt.timedelta(n)
            nights[unit, day.year, day.month] += 1
            revenue[unit, day.year, day.month] += Fraction(p.get("price") or 0) / (end - start).days
    return {k: (n, int(revenue[k] * 100 + Fraction(1, 2))) for k, n in nights.items()}


def test_undone_rates_match_reference_sql(spark, sf_mid):
    assert_same_rows(audit_jobs.undo_rate_changes(spark, sf_mid), rate_undo.UNDONE_RATES_SQL, sf_mid)


def test_undo_writes_rates_and_audit_rows_together(spark, scratch_dir):
    d, bot, at = dt.date(2026, 1, 5), "bot@x.test", dt.datetime
    held = {1: 50, 2: 60, 3: 70, 4: 80}
    rates = [(k, 1, d + dt.timedelta(days=k), Decimal(v), "x", rows.TS) for k, v in held.items()]
    # made-up history: 1 added by the account, 2 changed twice, 3 changed by someone else afterwards, 4 untouched; 5 and 6
    # deleted from one day, 7 deleted from a day that has a rate again
    gone = lambda day, rate: json.dumps({"unitId": 1, "date": f"2026-02-{day:02}T00:00:00.000Z", "rate": rate})
    events = [("1", "Insert", bot, None), ("2", "Update", "ann", '{"rate":1}'), ("2", "Update", bot, '{"rate":61.5}'),
              ("2", "Update", bot, '{"rate":9}'), ("3", "Update", bot, '{"rate":8}'), ("3", "Update", "ann", '{"rate":7}'),
              ("5", "Delete", bot, gone(1, 11)), ("6", "Delete", bot, gone(1, 12)),
              ("7", "Delete", bot, json.dumps({"unitId": 1, "date": "2026-01-09", "rate": 5}))]
    log = [(k, "Rate", e, action, by, at(2026, 1, 1, k), old, None) for k, (e, action, by, old) in enumerate(events)]
    spark.createDataFrame(rates, rows.RATES_SCHEMA).write.parquet(f"{scratch_dir}/rates.parquet")
    spark.createDataFrame(log, "audit_id long, entity_type string, entity_id string, action string, changed_by string, "
                               "changed_at timestamp_ntz, old_values string, new_values string").write.parquet(f"{scratch_dir}/audit_log.parquet")
    run = f"{scratch_dir}/run"
    for _ in range(2):
        got = audit_jobs.undo_rate_changes(spark, scratch_dir, run, account=bot, since=at(2026, 1, 1)).collect()
        assert {r["rate_id"]: r["nightly_rate"] for r in got} == {2: Decimal("61.5"), 3: 70, 4: 80, 6: 12}
    added = spark.read.parquet(f"{run}/audit_log").filter("audit_id > 8").collect()
    assert sorted((r["entity_id"], r["action"]) for r in added) == [("1", "Delete"), ("2", "Update"), ("6", "Insert")]
    assert sorted(r["audit_id"] for r in added) == [9, 10, 11]


def test_only_a_payloads_own_fields_are_erased(spark):
    # made-up payloads of one long-past stay
    texts = ['{"firstName":"Ann","extra":{"email":"a}b","deep":[{"phone":"1"}]},"phone":{"x":"}"},"price":10.50}', '{} behind', '{"email":"a@x.test"} {}',
             ' { "lastName" : "B\\"}", "id" : 7 } ', "{}", "[1]", None, '{"firstName":"A"']
    log = spark.createDataFrame([(k, "Booking", "b0", "Update", "x", rows.TS, t, None) for k, t in enumerate(texts)],
                                "audit_id long, entity_type string, entity_id string, action string, changed_by string, "
                                "changed_at timestamp_ntz, old_values string, new_values string")
    once = erasure.erase_guest_data(rows.bookings(spark), log, dt.date(2025, 1, 1)).audit_log
    twice = erasure.erase_guest_data(rows.bookings(spark), once, dt.date(2025, 1, 1)).audit_log
    want = ['{"firstName":"erased","extra":{"email":"a}b","deep":[{"phone":"1"}]},"phone":null,"price":10.50}', None, None,
            '{"lastName":null,"id" : 7}', "{}", None, None, None]
    for erased in (once, twice):
        assert [r["old_values"] for r in erased.orderBy("audit_id").collect()] == want
