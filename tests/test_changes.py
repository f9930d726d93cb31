"""Change jobs: worked cases, reference SQL, audit chains and rerun safety."""

import datetime as dt
from decimal import Decimal

from lodgeflow.operators import  verdicts
from lodgeflow.plans import changes

ACTORS_SCHEMA = "email string, claims array<struct<typ:string,val:array<string>>>"
RANGE_SCHEMA = ("seq bigint, method string, actor string, changed_at timestamp_ntz, unit_ids array<bigint>, "
                "start_date date, end_date date, nightly_rate decimal(10,2)")
T = dt.datetime(2026, 3, 1, 9, 0, 0)


def _actors(spark):
    # made-up identities for the test
    return spark.createDataFrame([("admin@x.test", [("groups", ["lodging-admins"])]),
                                  ("staff@x.test", [("groups", ["staff"])])], ACTORS_SCHEMA)


def test_import_audit_chain_counts(spark, sf_mid):
    res = changes.import_rate_rows_result(spark, sf_mid)
    judged = verdicts.judge_rate_rows(*[spark.read.parquet(f"{sf_mid}/{t}.parquet")
                                        for t in ("rate_rows", "actors", "rental_units")])
    assert res.audit.count() == judged.filter("verdict = 'ok'").count()
    assert res.audit.select("audit_id").distinct().count() == res.audit.count()


def test_rerun_after_commit_applies_once(spark, sf_small, scratch_dir):
    first = changes.apply_rate_ranges(spark, sf_small, run_dir=scratch_dir).collect()
    again = changes.apply_rate_ranges(spark, sf_small, run_dir=scratch_dir).collect()
    assert sorted(first) == sorted(again)
    audit = spark.read.parquet(f"{scratch_dir}/audit")
    assert audit.count() == audit.select("audit_id").distinct().count()


def test_write_together_for_every_change_job(spark, sf_small, tmp_path):
    from lodgeflow.plans import sheets
    jobs = {"bookings": changes.apply_booking_requests, "rates": changes.import_rate_rows,
            "lines": sheets.import_rate_sheets, "replay": changes.interleaved_change_replay}
    for name, job in jobs.items():
        run = str(tmp_path / name)
        first = sorted(job(spark, sf_small, run_dir=run).collect())
        assert (tmp_path / name / "_COMMITTED").exists()
        assert sorted(job(spark, sf_small, run_dir=run).collect()) == first
    assert spark.read.parquet(str(tmp_path / "rates" / "batches")).count() > 0
    assert spark.read.parquet(str(tmp_path / "lines" / "summary")).count() > 0
    assert spark.read.parquet(str(tmp_path / "bookings" / "audit")).count() > 0


def test_audit_append_keeps_the_log(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/audit_log.parquet")
    appended = changes.audit_append(spark, sf_small)
    assert appended.join(log, "audit_id", "left_anti").count() == \
        changes.import_rate_rows_result(spark, sf_small).audit.count()
    assert appended.select("audit_id").distinct().count() == appended.count()


def test_replay_numbers_one_trail(spark, sf_small):
    audit = changes.interleaved_change_replay_result(spark, sf_small).audit.select("audit_id", "entity_type").collect()
    assert len({r.audit_id for r in audit}) == len(audit) and len({r.entity_type for r in audit}) == 2
