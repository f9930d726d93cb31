"""Change jobs: apply request tables to the stored tables, with audit rows and rejects.

Without ``run_dir`` a job returns its new table lazily.  With ``run_dir`` it
writes the new table, the audit rows and the rejects together (see
``plans.commit``) and returns the written table; a rerun with the same folder
applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import booking_changes, rate_changes, replay, verdicts
from lodgeflow.operators.audit_trail import append_changes
from lodgeflow.plans.commit import committed_table, write_together
from lodgeflow.session import cut_lineage
from lodgeflow.sources.tables import read_table

BOOKING_BATCH = "booking-requests"


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _maybe(materialize, df: DataFrame) -> DataFrame:
    return materialize(df) if materialize is not None else df


def import_rate_rows_result(spark: SparkSession, base_dir: str, materialize=None,
                            with_row_num: bool = True) -> rate_changes.RateChangeResult:
    """The import's new table, audit rows and rejects.  ``materialize`` (e.g.
    ``session.cut_lineage``) is applied to the judged rows when several of the
    outputs will be computed, so the judging runs once.  Only the rejects need
    ``with_row_num``."""
    rates, rows, units, actors, log = _t(spark, base_dir, "rates", "rate_rows", "rental_units", "actors",
                                         "audit_log")
    judged = _maybe(materialize, verdicts.judge_rate_rows(rows, actors, units, with_row_num=with_row_num))
    return rate_changes.import_rate_rows(rates, judged, audit_log=log, units=units)


def import_rate_rows(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Bulk rate rows applied batch by batch; returns the rates table after the import."""
    if run_dir is None:
        return import_rate_rows_result(spark, base_dir, with_row_num=False).rates
    if (done := committed_table(spark, run_dir, "rates")) is not None:
        return done
    result = import_rate_rows_result(spark, base_dir, materialize=cut_lineage)
    rows, units, actors = _t(spark, base_dir, "rate_rows", "rental_units", "actors")
    batches = rate_changes.batch_counts(verdicts.judge_rate_rows(rows, actors, units, with_row_num=False))
    written = write_together(spark, run_dir, {"rates": result.rates, "audit": result.audit,
                                              "rejects": result.rejects, "batches": batches})
    return written["rates"]


def apply_rate_ranges_result(spark: SparkSession, base_dir: str,
                             materialize=None) -> rate_changes.RateChangeResult:
    rates, reqs, units, actors, log = _t(spark, base_dir, "rates", "range_requests", "rental_units",
                                         "actors", "audit_log")
    judged = _maybe(materialize, verdicts.judge_range_requests(reqs, actors, units))
    return rate_changes.apply_rate_ranges(rates, judged, audit_log=log, units=units)


def apply_rate_ranges(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rate range sets and clears applied in seq order; returns the rates table after them."""
    if run_dir is None:
        return apply_rate_ranges_result(spark, base_dir).rates
    if (done := committed_table(spark, run_dir, "rates")) is not None:
        return done
    result = apply_rate_ranges_result(spark, base_dir, materialize=cut_lineage)
    return write_together(spark, run_dir, {"rates": result.rates, "audit": result.audit,
                                           "rejects": result.rejects})["rates"]


def apply_booking_requests_result(spark: SparkSession, base_dir: str, batch_id: str = BOOKING_BATCH,
                                  materialize=None) -> booking_changes.BookingChangeResult:
    bookings, reqs, units, rates, actors, log = _t(spark, base_dir, "bookings", "booking_requests",
                                                   "rental_units", "rates", "actors", "audit_log")
    judged = verdicts.judge_booking_requests(reqs, actors, units)
    return booking_changes.apply_booking_requests(bookings, judged, rates, batch_id, audit_log=log,
                                                  materialize=materialize)


def apply_booking_requests(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                           batch_id: str = BOOKING_BATCH) -> DataFrame:
    """Booking requests applied in seq order; returns the bookings table after them."""
    if run_dir is None:
        return apply_booking_requests_result(spark, base_dir, batch_id).bookings
    if (done := committed_table(spark, run_dir, "bookings")) is not None:
        return done
    result = apply_booking_requests_result(spark, base_dir, batch_id, materialize=cut_lineage)
    return write_together(spark, run_dir, {"bookings": result.bookings, "audit": result.audit,
                                           "rejects": result.rejects})["bookings"]


def interleaved_change_replay_result(spark: SparkSession, base_dir: str,
                                     batch_id: str = BOOKING_BATCH) -> replay.ReplayResult:
    bookings, rates, units, actors, log = _t(spark, base_dir, "bookings", "rates", "rental_units", "actors",
                                             "audit_log")
    ranges, rows, reqs = _t(spark, base_dir, "range_requests", "rate_rows", "booking_requests")
    judged_bookings = cut_lineage(verdicts.judge_booking_requests(reqs, actors, units))
    judged_ranges = cut_lineage(verdicts.judge_range_requests(ranges, actors, units))
    judged_rows = cut_lineage(verdicts.judge_rate_rows(rows, actors, units))
    return replay.interleaved_change_replay(bookings, rates, judged_bookings, judged_ranges, judged_rows, batch_id,
                                            audit_log=log, materialize=cut_lineage)


def interleaved_change_replay(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rate ranges, bulk rate rows and booking requests replayed in time order; returns the bookings.

    Each booking is priced by the rates standing at its moment.  With
    ``run_dir`` both new tables, their audit rows and the rejects are written together.
    """
    if run_dir is not None and (done := committed_table(spark, run_dir, "bookings")) is not None:
        return done
    result = interleaved_change_replay_result(spark, base_dir)
    if run_dir is None:
        return result.bookings
    written = write_together(spark, run_dir, {
        "bookings": result.bookings, "rates": result.rates, "audit": result.audit, "rejects": result.rejects})
    return written["bookings"]


def stay_final_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price every accepted booking create or edit would be stored with."""
    reqs, units, rates, actors = _t(spark, base_dir, "booking_requests", "rental_units", "rates", "actors")
    return booking_changes.stay_final_price(verdicts.judge_booking_requests(reqs, actors, units), rates)


def changes_authorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the actor of every change request may make it."""
    return verdicts.changes_authorize(*_t(spark, base_dir, "booking_requests", "range_requests", "rate_rows",
                                          "actors"))


def audit_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit log with the bulk rate import's audit rows appended."""
    imported = import_rate_rows_result(spark, base_dir, with_row_num=False)
    return append_changes(read_table(spark, base_dir, "audit_log"), imported.changes)
