"""Jobs over the audit log and the change-request tables' verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import audit, audit_repair, erasure, rate_undo, verdicts
from lodgeflow.operators.audit_trail import append_changes
from lodgeflow.operators.ordering import position_in_group
from lodgeflow.plans.commit import committed_table, write_together
from lodgeflow.session import cut_lineage
from lodgeflow.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def actor_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdicts.actor_roles(*_t(spark, base_dir, "actors"))


def booking_request_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdicts.booking_request_verdicts(
        *_t(spark, base_dir, "booking_requests", "actors", "rental_units"))


def range_request_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdicts.range_request_verdicts(*_t(spark, base_dir, "range_requests", "actors", "rental_units"))


def rate_row_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdicts.rate_row_verdicts(*_t(spark, base_dir, "rate_rows", "actors", "rental_units"))


def audit_history(spark: SparkSession, base_dir: str, entities: DataFrame | None = None) -> DataFrame:
    return audit.audit_history(*_t(spark, base_dir, "audit_log"), entities=entities)


def audit_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_flatten(*_t(spark, base_dir, "audit_log"))


def actor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.actor_activity(*_t(spark, base_dir, "audit_log"))


def rate_history_from_audit(spark: SparkSession, base_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return audit.rate_history_from_audit(*_t(spark, base_dir, "audit_log"), as_of=as_of)


def booking_state_from_audit(spark: SparkSession, base_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return audit.booking_state_from_audit(*_t(spark, base_dir, "audit_log"), as_of=as_of)


def audit_rate_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_rate_reconciliation(*_t(spark, base_dir, "rates", "audit_log"))


def audit_chain_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_chain_breaks(*_t(spark, base_dir, "audit_log"))


def repair_audit_log(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                     changed_by: str = "audit-repair", changed_at: dt.datetime | None = None) -> DataFrame:
    """The change rows missing from the audit log, so that its last states match the stored tables.

    With ``run_dir`` the log with these rows behind it is written there too, once; they are dated
    ``changed_at``, by default the log's latest time, and so are its last changes.
    """
    log, bookings, rates = _t(spark, base_dir, "audit_log", "bookings", "rates")
    if run_dir is None:
        return audit_repair.missing_changes(log, bookings, rates)
    if (done := committed_table(spark, run_dir, "missing")) is not None:
        return done
    missing = cut_lineage(audit_repair.missing_changes(log, bookings, rates))
    latest = F.lit(changed_at).cast("timestamp_ntz") if changed_at else log.select(F.max("changed_at")).scalar()
    rows = _placed(missing).withColumn("changed_by", F.lit(changed_by)).withColumn("changed_at", latest)
    return write_together(spark, run_dir, {"missing": missing, "audit_log": append_changes(log, rows)})["missing"]


def _placed(changes: DataFrame) -> DataFrame:
    """Changes of one moment, at most one per entity, with their place in an order that is the same in every run."""
    hashed = changes.withColumn("_h", F.xxhash64("entity_type", "entity_id"))
    return position_in_group(hashed, [], ["_h", "entity_type", "entity_id"], "change_no", range_width=1 << 50).drop("_h")


def undo_rate_changes(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                      account: str = "rates.bot@innkeep.example", since: dt.datetime = dt.datetime(2025, 7, 1),
                      changed_by: str = "rate-undo", changed_at: dt.datetime | None = None) -> DataFrame:
    """The rates table without what ``account`` did to it since a given moment, unless others changed it afterwards.

    With ``run_dir`` the rates are written there together with the audit log, which gets one row per rate that
    changed, dated ``changed_at``, by default the log's latest time.
    """
    log, rates = _t(spark, base_dir, "audit_log", "rates")
    if run_dir is None:
        return rate_undo.undo_rate_changes(rates, log, account, since).rates
    if (done := committed_table(spark, run_dir, "rates")) is not None:
        return done.select(*rate_undo.RATE)
    undone = rate_undo.undo_rate_changes(rates, log, account, since)
    latest = F.lit(changed_at).cast("timestamp_ntz") if changed_at else log.select(F.max("changed_at")).scalar()
    made = rates.select("rate_id", "created_by", "created_at")
    whole = undone.rates.join(made, "rate_id", "left").withColumns(
        {"created_by": F.coalesce("created_by", F.lit(changed_by)), "created_at": F.coalesce("created_at", latest)})
    changes = _placed(undone.changes.withColumn("entity_type", F.lit("Rate"))) \
        .withColumn("changed_by", F.lit(changed_by)).withColumn("changed_at", latest)
    return write_together(spark, run_dir, {"rates": whole, "audit_log": append_changes(log, changes)})["rates"].select(*rate_undo.RATE)


def erase_guest_data(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                     cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The audit log without the guests of stays that ended before ``cutoff``, payloads as maps.

    With ``run_dir`` the erased bookings and the erased log, payloads as JSON text, are written together.
    """
    log, bookings = _t(spark, base_dir, "audit_log", "bookings")
    erased = erasure.erase_guest_data(bookings, log, cutoff)
    if run_dir is None:
        return erasure.with_payload_maps(erased.audit_log)
    written = write_together(spark, run_dir, {"bookings": erased.bookings, "audit_log": erased.audit_log})
    return erasure.with_payload_maps(written["audit_log"])
