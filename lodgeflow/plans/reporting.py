"""Reporting jobs: nights, monthly occupancy and revenue, two-year view."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import pace, reports, stays
from lodgeflow.session import cut_lineage
from lodgeflow.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 15)


def _bu(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "bookings"), read_table(spark, base_dir, "rental_units")


def booking_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per night of each live booking, with its share of the price."""
    return stays.booking_nights(read_table(spark, base_dir, "bookings"))


def refresh_report_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the reporting tables and register them as views.

    Views: ``booking_nights``, ``occupancy_by_unit_month`` and
    ``revenue_by_unit_month``.  With ``out_dir`` the nights table and the two
    unit-month tables (each partitioned by year) are written there first and
    the views read the written files; without it the views are lazy.  Returns
    the combined unit-month table.
    """
    bookings, units = _bu(spark, base_dir)
    nights = stays.booking_nights(bookings)
    table = reports.unit_month_report_table(bookings, units)
    keys = ["property_id", "unit_id", "year", "month"]
    occupancy = table.select(*keys, "nights_booked", "days_in_month", "occupancy_pct")
    revenue = table.select(*keys, "revenue")
    if out_dir is not None:
        # both tables come from one aggregate: cut lineage so it runs once
        table = cut_lineage(table)
        occupancy = table.select(*keys, "nights_booked", "days_in_month", "occupancy_pct")
        revenue = table.select(*keys, "revenue")
        paths = {name: os.path.join(out_dir, name) for name in
                 ("booking_nights", "occupancy_by_unit_month", "revenue_by_unit_month")}
        nights.write.mode("overwrite").parquet(paths["booking_nights"])
        occupancy.write.mode("overwrite").partitionBy("year").parquet(paths["occupancy_by_unit_month"])
        revenue.write.mode("overwrite").partitionBy("year").parquet(paths["revenue_by_unit_month"])
        nights = spark.read.parquet(paths["booking_nights"])
        occupancy = spark.read.parquet(paths["occupancy_by_unit_month"]).select(*occupancy.columns)
        revenue = spark.read.parquet(paths["revenue_by_unit_month"]).select(*revenue.columns)
        table = occupancy.join(revenue, keys).select(*table.columns)
    nights.createOrReplaceTempView("booking_nights")
    occupancy.createOrReplaceTempView("occupancy_by_unit_month")
    revenue.createOrReplaceTempView("revenue_by_unit_month")
    return table


def occupancy_report(spark: SparkSession, base_dir: str, property_id: int | None = None,
                     year: int | None = None) -> DataFrame:
    return reports.occupancy_report(*_bu(spark, base_dir), property_id=property_id, year=year)


def revenue_report(spark: SparkSession, base_dir: str, property_id: int | None = None,
                   year: int | None = None) -> DataFrame:
    return reports.revenue_report(*_bu(spark, base_dir), property_id=property_id, year=year)


def two_year_report(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    property_id: int | None = None) -> DataFrame:
    """Occupancy and revenue for the as-of year and the next; all properties unless one is named."""
    return reports.two_year_report(*_bu(spark, base_dir), as_of_year=as_of.year,
                                   property_id=property_id)


def occupancy_by_property_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.occupancy_by_property_month(*_bu(spark, base_dir))


def revenue_by_property_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_property_month(*_bu(spark, base_dir))


def occupancy_by_unit_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked nights, days in the month and unrounded occupancy % per unit and month."""
    t = reports.unit_month_report_table(*_bu(spark, base_dir))
    return t.select("property_id", "unit_id", "year", "month", "nights_booked", "days_in_month", "occupancy_pct")


def revenue_by_unit_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact prorated revenue per unit and month (a stay across a month end feeds both)."""
    t = reports.unit_month_report_table(*_bu(spark, base_dir))
    return t.select("property_id", "unit_id", "year", "month", "revenue")


def booking_pace(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Nights and revenue on the books per property for the next 12 months, next to a year earlier."""
    return pace.booking_pace(*_bu(spark, base_dir), as_of)
