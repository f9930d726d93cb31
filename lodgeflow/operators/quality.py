"""Checking stored tables against their declared rules.

Parquet enforces no keys or checks, so the schema's rules are checked as a
job: primary and unique keys, references, row checks, required fields and
text lengths.  Each table is checked in one pass -- key counts and parent
lookups arrive by joins, row rules are columns -- that tags every row with the
rules it breaks.  Tagged rows can be quarantined and the rest kept clean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBLEM = "struct<rule:string,column_name:string,key_value:string>"


@dataclass(frozen=True)
class TableRules:
    key: str
    required: tuple[str, ...]
    lengths: dict[str, int]
    unique: tuple[tuple[str, ...], ...] = ()
    parents: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    checks: tuple[tuple[str, str, str], ...] = ()  # (rule, column, SQL condition that must hold)


# The declared rules of the stored tables: keys, references, checks, NOT NULL
# columns and text lengths in characters.
STORED_TABLE_RULES = {
    "lodging_properties": TableRules(
        key="property_id", required=("property_id", "name", "short_code", "created_at"),
        lengths={"name": 100, "short_code": 20}, unique=(("short_code",),)),
    "rental_units": TableRules(
        key="unit_id", required=("unit_id", "property_id", "unit_label", "is_active", "created_at"),
        lengths={"unit_label": 20}, unique=(("property_id", "unit_label"),),
        parents=(("property_id", "lodging_properties", "property_id"),)),
    "bookings": TableRules(
        key="booking_id",
        required=("booking_id", "unit_id", "check_in", "check_out", "first_name", "is_deleted", "created_by",
                  "created_at"),
        lengths={"first_name": 100, "last_name": 100, "email": 255, "phone": 30, "birth_month": 20,
                 "created_by": 255, "modified_by": 255},
        parents=(("unit_id", "rental_units", "unit_id"),),
        checks=(("bad dates", "check_out", "check_out > check_in"),)),
    "rates": TableRules(
        key="rate_id", required=("rate_id", "unit_id", "rate_date", "nightly_rate", "created_by", "created_at"),
        lengths={"created_by": 255}, unique=(("unit_id", "rate_date"),),
        parents=(("unit_id", "rental_units", "unit_id"),),
        checks=(("negative rate", "nightly_rate", "nightly_rate >= 0"),)),
    "audit_log": TableRules(
        key="audit_id", required=("audit_id", "entity_type", "entity_id", "action", "changed_by", "changed_at"),
        lengths={"entity_type": 20, "entity_id": 50, "action": 10, "changed_by": 255}),
}


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _problem(cond: Column, rule: str, column: str, key_value: Column) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                 key_value.alias("key_value")))


def check_table(df: DataFrame, rules: TableRules, tables: dict[str, DataFrame]) -> DataFrame:
    """The table with a ``problems`` array column of (rule, column_name, key_value)."""
    first = F.col(df.columns[0]).cast("string")
    tagged = df
    problems = []
    groups = [("duplicate key", (rules.key,))] + [("duplicate unique", u) for u in rules.unique]
    for i, (rule, cols) in enumerate(groups):
        name = f"_dup{i}"
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        counts = (df.filter(present)
                  .groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1))
        tagged = tagged.join(counts, list(cols), "left")
        problems.append(_problem(F.col(name).isNotNull(), rule, "|".join(cols), _key_text(cols)))
    for i, (col, parent, parent_col) in enumerate(rules.parents):
        name = f"_parent{i}"
        keys = tables[parent].select(F.col(parent_col).alias(name)).distinct()
        tagged = tagged.join(keys, F.col(col) == F.col(name), "left")
        problems.append(_problem(F.col(col).isNotNull() & F.col(name).isNull(), "missing parent", col, first))
    for rule, col, condition in rules.checks:
        problems.append(_problem(~F.expr(condition), rule, col, first))
    for col in rules.required:
        problems.append(_problem(F.col(col).isNull(), "null required", col, first))
    for col, limit in rules.lengths.items():
        problems.append(_problem(F.char_length(col) > limit, "too long", col, first))
    helper = [c for c in tagged.columns if c.startswith("_dup") or c.startswith("_parent")]
    return tagged.withColumn("problems", F.array_compact(F.array(*problems))).drop(*helper)


def validate_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(violations, checked tables).  Violations: table_name, rule, column_name,
    key_value, once per distinct finding."""
    checked = {name: check_table(tables[name], rules, tables) for name, rules in STORED_TABLE_RULES.items()}
    parts = [df.select(F.lit(name).alias("table_name"), F.explode("problems").alias("p"))
             for name, df in checked.items()]
    violations = parts[0]
    for p in parts[1:]:
        violations = violations.unionByName(p)
    violations = violations.select("table_name", "p.rule", "p.column_name", "p.key_value").distinct()
    return violations, checked


def quarantine_split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(breaking rows with their problems, clean rows without the helper column)."""
    bad = checked.filter(F.size("problems") > 0)
    clean = checked.filter(F.size("problems") == 0).drop("problems")
    return bad, clean


VALIDATE_STORED_TABLES_SQL = """
WITH v AS (
    SELECT 'lodging_properties' AS table_name, 'duplicate key' AS rule, 'property_id' AS column_name,
           CAST(property_id AS VARCHAR) AS key_value
    FROM lodging_properties WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
    UNION ALL SELECT 'rental_units', 'duplicate key', 'unit_id', CAST(unit_id AS VARCHAR)
    FROM rental_units WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1
    UNION ALL SELECT 'bookings', 'duplicate key', 'booking_id', booking_id
    FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
    UNION ALL SELECT 'rates', 'duplicate key', 'rate_id', CAST(rate_id AS VARCHAR)
    FROM rates WHERE rate_id IS NOT NULL GROUP BY rate_id HAVING count(*) > 1
    UNION ALL SELECT 'audit_log', 'duplicate key', 'audit_id', CAST(audit_id AS VARCHAR)
    FROM audit_log WHERE audit_id IS NOT NULL GROUP BY audit_id HAVING count(*) > 1
    UNION ALL SELECT 'lodging_properties', 'duplicate unique', 'short_code', short_code
    FROM lodging_properties WHERE short_code IS NOT NULL GROUP BY short_code HAVING count(*) > 1
    UNION ALL SELECT 'rental_units', 'duplicate unique', 'property_id|unit_label', CAST(property_id AS VARCHAR) || '|' || unit_label
    FROM rental_units WHERE property_id IS NOT NULL AND unit_label IS NOT NULL
    GROUP BY property_id, unit_label HAVING count(*) > 1
    UNION ALL SELECT 'rates', 'duplicate unique', 'unit_id|rate_date', CAST(unit_id AS VARCHAR) || '|' || CAST(rate_date AS VARCHAR)
    FROM rates WHERE unit_id IS NOT NULL AND rate_date IS NOT NULL GROUP BY unit_id, rate_date HAVING count(*) > 1
    UNION ALL SELECT 'rental_units', 'missing parent', 'property_id', CAST(unit_id AS VARCHAR) FROM rental_units
    WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM lodging_properties WHERE property_id IS NOT NULL)
    UNION ALL SELECT 'bookings', 'missing parent', 'unit_id', booking_id FROM bookings
    WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM rental_units WHERE unit_id IS NOT NULL)
    UNION ALL SELECT 'rates', 'missing parent', 'unit_id', CAST(rate_id AS VARCHAR) FROM rates
    WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM rental_units WHERE unit_id IS NOT NULL)
    UNION ALL SELECT 'bookings', 'bad dates', 'check_out', booking_id FROM bookings WHERE NOT (check_out > check_in)
    UNION ALL SELECT 'rates', 'negative rate', 'nightly_rate', CAST(rate_id AS VARCHAR) FROM rates WHERE nightly_rate < 0
    UNION ALL SELECT 'bookings', 'too long', c, booking_id FROM (
        SELECT booking_id, unnest([
            CASE WHEN length(first_name) > 100 THEN 'first_name' END,
            CASE WHEN length(last_name) > 100 THEN 'last_name' END,
            CASE WHEN length(email) > 255 THEN 'email' END,
            CASE WHEN length(phone) > 30 THEN 'phone' END,
            CASE WHEN length(birth_month) > 20 THEN 'birth_month' END,
            CASE WHEN length(created_by) > 255 THEN 'created_by' END,
            CASE WHEN length(modified_by) > 255 THEN 'modified_by' END]) AS c FROM bookings) WHERE c IS NOT NULL
    UNION ALL SELECT 'lodging_properties', 'too long', c, CAST(property_id AS VARCHAR) FROM (
        SELECT property_id, unnest([CASE WHEN length(name) > 100 THEN 'name' END,
                                    CASE WHEN length(short_code) > 20 THEN 'short_code' END]) AS c
        FROM lodging_properties) WHERE c IS NOT NULL
    UNION ALL SELECT 'rental_units', 'too long', 'unit_label', CAST(unit_id AS VARCHAR) FROM rental_units
    WHERE length(unit_label) > 20
    UNION ALL SELECT 'rates', 'too long', 'created_by', CAST(rate_id AS VARCHAR) FROM rates WHERE length(created_by) > 255
    UNION ALL SELECT 'audit_log', 'too long', c, CAST(audit_id AS VARCHAR) FROM (
        SELECT audit_id, unnest([CASE WHEN length(entity_type) > 20 THEN 'entity_type' END,
                                 CASE WHEN length(entity_id) > 50 THEN 'entity_id' END,
                                 CASE WHEN length(action) > 10 THEN 'action' END,
                                 CASE WHEN length(changed_by) > 255 THEN 'changed_by' END]) AS c
        FROM audit_log) WHERE c IS NOT NULL
    UNION ALL SELECT 'bookings', 'null required', c, booking_id FROM (
        SELECT booking_id, unnest([
            CASE WHEN booking_id IS NULL THEN 'booking_id' END, CASE WHEN unit_id IS NULL THEN 'unit_id' END,
            CASE WHEN check_in IS NULL THEN 'check_in' END, CASE WHEN check_out IS NULL THEN 'check_out' END,
            CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN is_deleted IS NULL THEN 'is_deleted' END,
            CASE WHEN created_by IS NULL THEN 'created_by' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM bookings) WHERE c IS NOT NULL
    UNION ALL SELECT 'lodging_properties', 'null required', c, CAST(property_id AS VARCHAR) FROM (
        SELECT property_id, unnest([
            CASE WHEN property_id IS NULL THEN 'property_id' END, CASE WHEN name IS NULL THEN 'name' END,
            CASE WHEN short_code IS NULL THEN 'short_code' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM lodging_properties) WHERE c IS NOT NULL
    UNION ALL SELECT 'rental_units', 'null required', c, CAST(unit_id AS VARCHAR) FROM (
        SELECT unit_id, unnest([
            CASE WHEN unit_id IS NULL THEN 'unit_id' END, CASE WHEN property_id IS NULL THEN 'property_id' END,
            CASE WHEN unit_label IS NULL THEN 'unit_label' END, CASE WHEN is_active IS NULL THEN 'is_active' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM rental_units) WHERE c IS NOT NULL
    UNION ALL SELECT 'rates', 'null required', c, CAST(rate_id AS VARCHAR) FROM (
        SELECT rate_id, unnest([
            CASE WHEN rate_id IS NULL THEN 'rate_id' END, CASE WHEN unit_id IS NULL THEN 'unit_id' END,
            CASE WHEN rate_date IS NULL THEN 'rate_date' END, CASE WHEN nightly_rate IS NULL THEN 'nightly_rate' END,
            CASE WHEN created_by IS NULL THEN 'created_by' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c FROM rates) WHERE c IS NOT NULL
    UNION ALL SELECT 'audit_log', 'null required', c, CAST(audit_id AS VARCHAR) FROM (
        SELECT audit_id, unnest([
            CASE WHEN audit_id IS NULL THEN 'audit_id' END, CASE WHEN entity_type IS NULL THEN 'entity_type' END,
            CASE WHEN entity_id IS NULL THEN 'entity_id' END, CASE WHEN action IS NULL THEN 'action' END,
            CASE WHEN changed_by IS NULL THEN 'changed_by' END,
            CASE WHEN changed_at IS NULL THEN 'changed_at' END]) AS c FROM audit_log) WHERE c IS NOT NULL
)
SELECT DISTINCT table_name, rule, column_name, key_value FROM v
"""
