"""Taking back what one account did to the rates, without touching what others changed afterwards."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import audit_json
from lodgeflow.functions.dates import ntz_literal
from lodgeflow.operators.audit import payload

RATE = ["rate_id", "unit_id", "rate_date", "nightly_rate"]


class UndoneRates(NamedTuple):
    rates: DataFrame
    changes: DataFrame  # entity_id, action, old_values and new_values per rate that is not as it was


def faulty_runs(audit_log: DataFrame, account: str, since: dt.datetime) -> DataFrame:
    """Per rate whose last change is faulty: the ``first`` and ``last`` row of the unbroken series of faulty rows ending its log.

    A row is faulty if ``account`` made it at or after ``since``.  Both ends come from aggregates, so a rate with a very
    long history is never sorted whole.
    """
    log = audit_log.filter("entity_type = 'Rate'").select(
        "entity_id", "action", "old_values", F.struct("changed_at", "audit_id").alias("place"),
        ((F.col("changed_by") == account) & (F.col("changed_at") >= ntz_literal(since))).alias("faulty"))
    last_good = log.filter("not faulty").groupBy("entity_id").agg(F.max("place").alias("good"))
    row = F.struct("action", "old_values")
    return (log.filter("faulty").join(last_good, "entity_id", "left").filter("good is null or place > good")
            .groupBy("entity_id").agg(F.min_by(row, "place").alias("first"), F.max_by(row, "place").alias("last")))


def undo_rate_changes(rates: DataFrame, audit_log: DataFrame, account: str, since: dt.datetime) -> UndoneRates:
    """The rates as they were before the faulty changes that nobody has changed since.

    A rate that the account added is removed, one that it changed gets its former value, and one that it deleted
    returns unless its unit has a rate for that day again.  Of several returning to one day the highest id does.
    """
    was, gone = payload("first.old_values"), payload("last.old_values")
    runs = faulty_runs(audit_log, account, since).select(
        "entity_id", (F.col("first.action") == "Insert").alias("added"), (F.col("last.action") == "Delete").alias("deleted"),
        F.round(was["rate"].try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").alias("former"),
        gone["unitId"].try_cast("bigint").alias("gone_unit"), F.substring(gone["date"], 1, 10).try_cast("date").alias("gone_date"))
    stored = rates.withColumn("entity_id", F.col("rate_id").cast("string")).join(runs, "entity_id", "left")
    kept = stored.filter(~F.coalesce("added", F.lit(False)))
    now = kept.withColumn("nightly_rate", F.coalesce("former", "nightly_rate")).select(*RATE)

    lost = runs.filter("deleted and not added and former is not null and gone_unit is not null and gone_date is not null") \
        .withColumn("rate_id", F.col("entity_id").try_cast("bigint")).filter("cast(rate_id as string) = entity_id") \
        .join(rates.select("rate_id"), "rate_id", "left_anti")
    back = lost.groupBy(F.col("gone_unit").alias("unit_id"), F.col("gone_date").alias("rate_date")).agg(
        F.max("rate_id").alias("rate_id"), F.max_by("former", "rate_id").alias("nightly_rate")) \
        .join(now.select("unit_id", "rate_date"), ["unit_id", "rate_date"], "left_anti").select(*RATE)

    none = F.lit(None).cast("string")
    image = audit_json.rate_new(F.col("unit_id"), F.col("rate_date"), F.coalesce("former", "nightly_rate"), none)
    changed = stored.filter("added or former <> nightly_rate").select(
        "entity_id", F.when(F.col("added"), "Delete").otherwise("Update").alias("action"),
        F.when(F.col("added"), audit_json.rate_removed(F.col("unit_id"), F.col("rate_date"), F.col("nightly_rate")))
        .otherwise(audit_json.rate_old(F.col("nightly_rate"))).alias("old_values"),
        F.when(~F.col("added"), image).alias("new_values"))
    returned = back.select(
        F.col("rate_id").cast("string").alias("entity_id"), F.lit("Insert").alias("action"), none.alias("old_values"),
        audit_json.rate_new(F.col("unit_id"), F.col("rate_date"), F.col("nightly_rate"), none).alias("new_values"))
    return UndoneRates(now.unionByName(back), changed.unionByName(returned))


UNDONE_RATES_SQL = """
WITH log AS (SELECT *, changed_by = 'rates.bot@innkeep.example' AND changed_at >= TIMESTAMP '2025-07-01' AS faulty,
                    row_number() OVER (PARTITION BY entity_id ORDER BY changed_at DESC, audit_id DESC) AS back
             FROM audit_log WHERE entity_type = 'Rate'),
run AS (SELECT l.* FROM log l WHERE NOT EXISTS (
            SELECT 1 FROM log g WHERE g.entity_id = l.entity_id AND NOT g.faulty AND g.back <= l.back)),
ends AS (SELECT entity_id, arg_max(action, back) AS first_action, arg_min(action, back) AS last_action,
                arg_max(coalesce(old_values, '{}'), back) AS first_old, arg_min(coalesce(old_values, '{}'), back) AS last_old
         FROM run GROUP BY entity_id),
e AS (SELECT *, TRY_CAST(first_old ->> 'rate' AS DECIMAL(10,2)) AS former, TRY_CAST(last_old ->> 'unitId' AS BIGINT) AS u,
             TRY_CAST(left(last_old ->> 'date', 10) AS DATE) AS d FROM ends),
now AS (SELECT r.rate_id, r.unit_id, r.rate_date, coalesce(e.former, r.nightly_rate) AS nightly_rate
        FROM rates r LEFT JOIN e ON e.entity_id = CAST(r.rate_id AS VARCHAR) WHERE coalesce(first_action, '') <> 'Insert')
SELECT * FROM now
UNION ALL
SELECT CAST(entity_id AS BIGINT), u, d, former FROM e
WHERE first_action <> 'Insert' AND last_action = 'Delete' AND former IS NOT NULL AND u IS NOT NULL AND d IS NOT NULL
  AND entity_id NOT IN (SELECT CAST(rate_id AS VARCHAR) FROM rates)
  AND NOT EXISTS (SELECT 1 FROM now n WHERE n.unit_id = u AND n.rate_date = d)
QUALIFY row_number() OVER (PARTITION BY u, d ORDER BY CAST(entity_id AS BIGINT) DESC) = 1
"""
