"""Idempotent loading of properties and units.

A property is added unless its short code exists; a unit unless its property
already has a unit with the same label (exact text).  New ids continue above
the current maximum in a fixed order (by a hash of the natural key, then the
key), numbered with ``position_in_group`` so no single task numbers them all.
Loading the same list twice adds nothing the second time.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import ntz_literal
from lodgeflow.operators.ordering import position_in_group

_HASH_RANGE = 1 << 54  # 64-bit hashes fall into at most 1,024 ranges


class CatalogResult(NamedTuple):
    properties: DataFrame
    units: DataFrame


def _next_ids(new_rows: DataFrame, key_cols: list[str], existing: DataFrame, id_col: str) -> DataFrame:
    ordered = new_rows.withColumn("_h", F.xxhash64(*key_cols))
    numbered = position_in_group(ordered, [], ["_h", *key_cols], "_pos", range_width=_HASH_RANGE)
    top = existing.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return numbered.withColumn(id_col, (top + F.col("_pos")).cast("bigint")).drop("_h", "_pos")


def seed_catalog(properties: DataFrame, units: DataFrame, incoming: DataFrame,
                 now: dt.datetime) -> CatalogResult:
    """Load (short_code, name, unit_label) rows; returns the tables after loading."""
    created = ntz_literal(now)
    new_props = (incoming.groupBy("short_code").agg(F.min("name").alias("name"))
                 .join(properties.select("short_code"), "short_code", "left_anti"))
    new_props = _next_ids(new_props, ["short_code"], properties, "property_id").select(
        "property_id", "name", "short_code", created.alias("created_at"))
    all_props = properties.select(*new_props.columns).unionByName(new_props)

    wanted = (incoming.select("short_code", "unit_label").distinct()
              .join(all_props.select("property_id", "short_code"), "short_code")
              .select("property_id", "unit_label"))
    new_units = wanted.join(units.select("property_id", "unit_label"), ["property_id", "unit_label"], "left_anti")
    new_units = _next_ids(new_units, ["property_id", "unit_label"], units, "unit_id").select(
        "unit_id", "property_id", "unit_label", F.lit(True).alias("is_active"), created.alias("created_at"))
    all_units = units.select(*new_units.columns).unionByName(new_units)
    return CatalogResult(all_props, all_units)


def units_with_codes(result: CatalogResult) -> DataFrame:
    """short_code, unit_label, is_active for every unit after loading."""
    return (result.units.join(result.properties.select("property_id", "short_code"), "property_id")
            .select("short_code", "unit_label", "is_active"))
