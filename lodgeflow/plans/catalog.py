"""Catalog, calendar, template and table-check jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import calendar, catalog, quality
from lodgeflow.plans.commit import write_together
from lodgeflow.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 15)
DEFAULT_TEMPLATE_RANGE = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def availability_calendar(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          months: int = 12, property_id: int | None = None) -> DataFrame:
    """Every active unit and day for ``months`` whole months from as_of's month (all properties by default)."""
    units, bookings, rates = _t(spark, base_dir, "rental_units", "bookings", "rates")
    return calendar.availability_calendar(units, bookings, rates, as_of, months, property_id)


def export_rate_templates(spark: SparkSession, base_dir: str,
                          start: dt.date = DEFAULT_TEMPLATE_RANGE[0], end: dt.date = DEFAULT_TEMPLATE_RANGE[1],
                          unit_ids: Sequence[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """The rate template rows; with ``out_dir`` also one CSV per property written there,
    named ``<short_code>-rates-<start>-to-<end>.csv``."""
    props, units, rates = _t(spark, base_dir, "lodging_properties", "rental_units", "rates")
    template = calendar.rate_template(props, units, rates, start, end, unit_ids)
    if out_dir is not None:
        calendar.write_rate_templates(template, out_dir, start, end)
    return template


def seed_catalog(spark: SparkSession, base_dir: str, incoming: DataFrame, now: dt.datetime,
                 run_dir: str | None = None) -> DataFrame:
    """Load ``incoming`` (short_code, name, unit_label) into the catalog; returns units with codes.

    With ``run_dir`` the new properties and units snapshots are written there
    together; loading them again with the same list changes nothing.
    """
    props, units = _t(spark, base_dir, "lodging_properties", "rental_units")
    result = catalog.seed_catalog(props, units, incoming, now)
    if run_dir is not None:
        written = write_together(spark, run_dir, {"properties": result.properties, "units": result.units})
        result = catalog.CatalogResult(written["properties"], written["units"])
    return catalog.units_with_codes(result)


def validate_stored_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rule broken by a stored row; with ``out_dir`` also quarantined and clean rows per table."""
    tables = {name: read_table(spark, base_dir, name) for name in quality.STORED_TABLE_RULES}
    violations, checked = quality.validate_tables(tables)
    if out_dir is not None:
        frames = {}
        for name, df in checked.items():
            bad, clean = quality.quarantine_split(df)
            frames[f"quarantine/{name}"] = bad
            frames[f"clean/{name}"] = clean
        frames["violations"] = violations
        write_together(spark, out_dir, frames)
    return violations
