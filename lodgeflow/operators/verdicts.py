"""Decide, before anything is applied, whether each change request would be accepted.

Requests are judged in bulk: one pass of column rules, plus joins to the actor
and unit tables.  Reasons are tested in a fixed order and the first that holds
is reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import iso_date_strict
from lodgeflow.functions.roles import ADMIN_GROUP, GROUP_CLAIM_TYPES, is_admin
from lodgeflow.functions.text import blank_to_null
from lodgeflow.operators.ordering import position_in_group

BOOKING_TEXT_FIELDS = ["first_name", "last_name", "email", "phone", "birth_month"]


def actor_roles(actors: DataFrame, admin_group: str = ADMIN_GROUP,
                claim_types: Sequence[str] = GROUP_CLAIM_TYPES) -> DataFrame:
    """email, is_admin: admin when the first accepted group claim lists the admin group."""
    return actors.select("email", is_admin(F.col("claims"), admin_group, claim_types).alias("is_admin"))


def with_actor_role(requests: DataFrame, actors: DataFrame, actor_col: str = "actor") -> DataFrame:
    """Add ``is_admin`` for the request's actor (exact e-mail; unknown actors are not admins)."""
    roles = actor_roles(actors).withColumnRenamed("email", "_actor_email")
    joined = requests.join(roles, F.col(actor_col) == F.col("_actor_email"), "left")
    return joined.withColumn("is_admin", F.coalesce(F.col("is_admin"), F.lit(False))).drop("_actor_email")


def clean_booking_request(requests: DataFrame) -> DataFrame:
    """Trim guest text, turn empty text and birth year 0 into NULL."""
    out = requests
    for c in BOOKING_TEXT_FIELDS:
        out = out.withColumn(c, blank_to_null(c))
    return out.withColumn("birth_year", F.nullif(F.col("birth_year"), F.lit(0).cast("smallint")))


def booking_verdict(unit_known: Column) -> Column:
    writes = F.col("method").isin("POST", "PUT")
    missing = (F.col("unit_id").isNull() | (F.col("unit_id") == 0) | F.col("check_in").isNull()
               | F.col("check_out").isNull() | F.col("first_name").isNull())
    return (F.when(F.col("actor").isNull(), F.lit("unauthenticated"))
            .when(writes & missing, F.lit("missing field"))
            .when(writes & (F.col("check_in") >= F.col("check_out")), F.lit("bad dates"))
            .when(writes & ~unit_known, F.lit("unknown unit"))
            .when(F.col("method").isin("PUT", "DELETE") & F.col("booking_id").isNull(), F.lit("missing id"))
            .otherwise(F.lit("ok")))


def judge_booking_requests(requests: DataFrame, actors: DataFrame, units: DataFrame) -> DataFrame:
    """All request columns, cleaned, plus is_admin and verdict."""
    cleaned = with_actor_role(clean_booking_request(requests), actors)
    known = units.select(F.col("unit_id").alias("_known_unit")).distinct()
    joined = cleaned.join(known, F.col("unit_id") == F.col("_known_unit"), "left")
    return (joined.withColumn("verdict", booking_verdict(F.col("_known_unit").isNotNull()))
            .drop("_known_unit"))


def booking_request_verdicts(requests: DataFrame, actors: DataFrame, units: DataFrame) -> DataFrame:
    return judge_booking_requests(requests, actors, units).select(
        "seq", "method", "is_admin", "first_name", "verdict")


def judge_range_requests(requests: DataFrame, actors: DataFrame, units: DataFrame) -> DataFrame:
    """Range requests plus is_admin, verdict and the number of cells they touch."""
    r = with_actor_role(requests, actors)
    # a POST naming any unit absent from the unit table is refused: explode the
    # listed ids, anti-join the units, and mark the requests that had a miss
    listed = r.select("seq", F.explode("unit_ids").alias("unit_id"))
    unknown = (listed.join(units.select("unit_id"), "unit_id", "left_anti")
               .select("seq").distinct().withColumn("_has_unknown", F.lit(True)))
    r = r.join(unknown, "seq", "left")
    is_post = F.col("method") == "POST"
    invalid = (F.col("unit_ids").isNull() | (F.size("unit_ids") == 0) | F.col("start_date").isNull()
               | F.col("end_date").isNull()
               | (is_post & (F.col("nightly_rate").isNull() | (F.col("nightly_rate") < 0))))
    verdict = (F.when(F.col("actor").isNull(), F.lit("unauthenticated"))
               .when(~F.col("is_admin"), F.lit("forbidden"))
               .when(invalid, F.lit("invalid"))
               .when(is_post & (F.col("start_date") > F.col("end_date")), F.lit("reversed"))
               .when(is_post & F.coalesce(F.col("_has_unknown"), F.lit(False)), F.lit("unknown unit"))
               .otherwise(F.lit("ok")))
    units_n = F.size(F.array_distinct(F.array_compact("unit_ids"))).cast("bigint")
    days = (F.datediff("end_date", "start_date") + 1).cast("bigint")
    cells = (F.when(F.col("verdict") != "ok", F.lit(None).cast("bigint"))
             .when(F.col("start_date") > F.col("end_date"), F.lit(0).cast("bigint"))
             .otherwise(units_n * days))
    return r.withColumn("verdict", verdict).withColumn("cells", cells).drop("_has_unknown")


def range_request_verdicts(requests: DataFrame, actors: DataFrame, units: DataFrame) -> DataFrame:
    return judge_range_requests(requests, actors, units).select("seq", "method", "verdict", "cells")


def judge_rate_rows(rate_rows: DataFrame, actors: DataFrame, units: DataFrame,
                    with_row_num: bool = True) -> DataFrame:
    """Bulk rate rows (once per seq) plus is_admin, rate_date, row_num and verdict.

    ``row_num`` needs the whole batch; a caller judging part of a batch (a
    stream's micro-batch) passes ``with_row_num=False``.
    """
    rows = with_actor_role(rate_rows.dropDuplicates(["seq"]), actors)
    rows = rows.withColumn("rate_date", iso_date_strict(F.col("date_raw")))
    known = units.select(F.col("unit_id").alias("_known_unit")).distinct()
    rows = rows.join(known, F.col("unit_id") == F.col("_known_unit"), "left")
    # a rate too large for decimal(10,2) once rounded cannot be stored either
    too_large = F.round(F.col("rate").try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").isNull()
    invalid = (F.col("unit_id").isNull() | (F.col("unit_id") == 0) | F.col("rate_date").isNull()
               | F.col("rate").isNull() | F.isnan("rate") | (F.col("rate") < 0) | too_large)
    verdict = (F.when(F.col("actor").isNull(), F.lit("unauthenticated"))
               .when(~F.col("is_admin"), F.lit("forbidden"))
               .when(invalid, F.lit("invalid"))
               .when(F.col("_known_unit").isNull(), F.lit("no such unit"))
               .otherwise(F.lit("ok")))
    rows = rows.withColumn("verdict", verdict).drop("_known_unit")
    if not with_row_num:
        return rows.withColumn("row_num", F.lit(None).cast("bigint"))
    # row_num counts from 2, as on the uploaded sheet (line 1 is its header)
    rows = position_in_group(rows, ["batch_id"], "seq", "_pos")
    return rows.withColumn("row_num", F.col("_pos") + 1).drop("_pos")


def rate_row_verdicts(rate_rows: DataFrame, actors: DataFrame, units: DataFrame) -> DataFrame:
    return judge_rate_rows(rate_rows, actors, units).select("seq", "batch_id", "row_num", "verdict")


ADMIN_ROLES_CTE = """
roles AS (
    SELECT email,
           coalesce(list_contains(
               (list_filter(claims, lambda c: c.typ IN ('groups', 'idp_groups')))[1].val,
               'lodging-admins'), false) AS is_admin
    FROM actors
)
"""

ACTOR_ROLES_SQL = f"WITH {ADMIN_ROLES_CTE} SELECT email, is_admin FROM roles"

BOOKING_REQUEST_VERDICTS_SQL = f"""
WITH {ADMIN_ROLES_CTE},
r AS (
    SELECT seq, method, actor, booking_id, unit_id, check_in, check_out,
           nullif(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g'), '') AS first_name
    FROM booking_requests
)
SELECT r.seq, r.method, coalesce(roles.is_admin, false) AS is_admin, r.first_name,
       CASE
         WHEN r.actor IS NULL THEN 'unauthenticated'
         WHEN r.method IN ('POST', 'PUT') AND (r.unit_id IS NULL OR r.unit_id = 0 OR r.check_in IS NULL
              OR r.check_out IS NULL OR r.first_name IS NULL) THEN 'missing field'
         WHEN r.method IN ('POST', 'PUT') AND r.check_in >= r.check_out THEN 'bad dates'
         WHEN r.method IN ('POST', 'PUT') AND r.unit_id NOT IN (SELECT unit_id FROM rental_units)
              THEN 'unknown unit'
         WHEN r.method IN ('PUT', 'DELETE') AND r.booking_id IS NULL THEN 'missing id'
         ELSE 'ok'
       END AS verdict
FROM r LEFT JOIN roles ON roles.email = r.actor
"""

RANGE_REQUEST_VERDICTS_SQL = f"""
WITH {ADMIN_ROLES_CTE},
r AS (
    SELECT q.*, coalesce(roles.is_admin, false) AS is_admin,
           EXISTS (SELECT 1 FROM (SELECT unnest(q.unit_ids) AS uid) l
                   WHERE l.uid IS NULL OR l.uid NOT IN (SELECT unit_id FROM rental_units)) AS has_unknown
    FROM range_requests q LEFT JOIN roles ON roles.email = q.actor
),
v AS (
    SELECT *, CASE
         WHEN actor IS NULL THEN 'unauthenticated'
         WHEN NOT is_admin THEN 'forbidden'
         WHEN unit_ids IS NULL OR len(unit_ids) = 0 OR start_date IS NULL OR end_date IS NULL
              OR (method = 'POST' AND (nightly_rate IS NULL OR nightly_rate < 0)) THEN 'invalid'
         WHEN method = 'POST' AND start_date > end_date THEN 'reversed'
         WHEN method = 'POST' AND has_unknown THEN 'unknown unit'
         ELSE 'ok' END AS verdict
    FROM r
)
SELECT seq, method, verdict,
       CASE WHEN verdict <> 'ok' THEN NULL
            WHEN start_date > end_date THEN 0
            ELSE len(list_distinct(list_filter(unit_ids, lambda x: x IS NOT NULL)))
                 * (date_diff('day', start_date, end_date) + 1) END AS cells
FROM v
"""

RATE_ROW_VERDICTS_SQL = f"""
WITH {ADMIN_ROLES_CTE},
r AS (SELECT DISTINCT * FROM rate_rows),
v AS (
    SELECT r.*, coalesce(roles.is_admin, false) AS is_admin,
           CASE WHEN regexp_full_match(r.date_raw, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                THEN try_strptime(r.date_raw, '%Y-%m-%d') END AS d
    FROM r LEFT JOIN roles ON roles.email = r.actor
)
SELECT seq, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY seq) + 1 AS row_num,
       CASE WHEN actor IS NULL THEN 'unauthenticated'
            WHEN NOT is_admin THEN 'forbidden'
            WHEN unit_id IS NULL OR unit_id = 0 OR d IS NULL OR rate IS NULL OR isnan(rate) OR rate < 0
                 OR TRY_CAST(round(TRY_CAST(rate AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) IS NULL
                 THEN 'invalid'
            WHEN unit_id NOT IN (SELECT unit_id FROM rental_units) THEN 'no such unit'
            ELSE 'ok' END AS verdict
FROM v
"""


def changes_authorize(booking_requests: DataFrame, range_requests: DataFrame, rate_rows: DataFrame,
                      actors: DataFrame) -> DataFrame:
    """Who may make each change: source, seq, actor, is_admin and verdict.

    No actor: 'unauthenticated'.  Rate changes (ranges and bulk rows) need an
    admin, else 'forbidden'.  Any signed-in actor may change bookings.
    """
    def tagged(df: DataFrame, source: str, needs_admin: bool) -> DataFrame:
        judged = with_actor_role(df.select("seq", "actor"), actors)
        verdict = F.when(F.col("actor").isNull(), F.lit("unauthenticated"))
        if needs_admin:
            verdict = verdict.when(~F.col("is_admin"), F.lit("forbidden"))
        return judged.select(F.lit(source).alias("source"), "seq", "actor", "is_admin",
                             verdict.otherwise(F.lit("ok")).alias("verdict"))
    return (tagged(booking_requests, "booking_requests", False)
            .unionByName(tagged(range_requests, "range_requests", True))
            .unionByName(tagged(rate_rows.dropDuplicates(["seq"]), "rate_rows", True)))


CHANGES_AUTHORIZE_SQL = f"""
WITH {ADMIN_ROLES_CTE},
c AS (SELECT 'booking_requests' AS source, seq, actor FROM booking_requests
      UNION ALL SELECT 'range_requests', seq, actor FROM range_requests
      UNION ALL SELECT DISTINCT 'rate_rows', seq, actor FROM rate_rows)
SELECT c.source, c.seq, c.actor, coalesce(roles.is_admin, false) AS is_admin,
       CASE WHEN c.actor IS NULL THEN 'unauthenticated'
            WHEN c.source <> 'booking_requests' AND NOT coalesce(roles.is_admin, false) THEN 'forbidden'
            ELSE 'ok' END AS verdict
FROM c LEFT JOIN roles ON roles.email = c.actor
"""
