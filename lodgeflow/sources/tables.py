"""Parquet table access.

Each stored table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Only
the scan is declared here; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "lodging_properties", "rental_units", "bookings", "rates", "audit_log",
    "booking_requests", "range_requests", "rate_rows", "sheet_uploads",
    "sheet_lines", "actors", "booking_terms", "guest_cards",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one stored table."""
    if name not in TABLE_NAMES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(base_dir, name))


def prune_rates(rates: DataFrame, start, end) -> DataFrame:
    """Restrict a rate-date filter to the matching month folders when the table is
    laid out by ``rate_month`` (see ``plans.layout``); a no-op otherwise."""
    if "rate_month" not in rates.columns:
        return rates
    months = F.col("rate_month")
    if start is not None:
        rates = rates.filter(months >= F.lit(start.strftime("%Y-%m")))
    if end is not None:
        rates = rates.filter(months <= F.lit(end.strftime("%Y-%m")))
    return rates


def prune_bookings(bookings: DataFrame, arriving_by) -> DataFrame:
    """Skip check-in-year folders after ``arriving_by``'s year when the table is laid
    out by ``check_in_year``; stays arriving later cannot overlap an earlier window."""
    if "check_in_year" not in bookings.columns or arriving_by is None:
        return bookings
    return bookings.filter(F.col("check_in_year") <= F.lit(arriving_by.year))
