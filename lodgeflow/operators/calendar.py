"""Dense unit-by-day grids: the availability calendar and the rate template.

A grid is built by expanding each unit over the requested days -- a generator,
not a join -- so its size is units x days, fixed by the parameters.  Bookings
and rates reach it through equi-joins on (unit, day): each stay is clipped to
the window before it expands, and "the covering booking" is an aggregate
(minimum by check-in, then id) rather than a sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.pricing import rate_days
from lodgeflow.operators.stays import live_bookings
from lodgeflow.sources.tables import prune_bookings, prune_rates


def month_window(as_of: dt.date, months: int) -> tuple[dt.date, dt.date]:
    """First day of as_of's month, and the last day ``months`` whole months later."""
    if months < 1:
        raise ValueError("months must be at least 1")
    start = as_of.replace(day=1)
    y, m = divmod(start.month - 1 + months, 12)
    end = dt.date(start.year + y, m + 1, 1) - dt.timedelta(days=1)
    return start, end


def _shown_rates(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    in_range = prune_rates(rates, start, end).filter(F.col("rate_date").between(F.lit(start), F.lit(end)))
    return rate_days(in_range).select("unit_id", F.col("night_date").alias("day"), "day_rate")


def availability_calendar(units: DataFrame, bookings: DataFrame, rates: DataFrame, as_of: dt.date,
                          months: int = 12, property_id: int | None = None) -> DataFrame:
    """One row per active unit and day of ``months`` whole months from as_of's month."""
    start, end = month_window(as_of, months)
    active = units.filter(F.col("is_active"))
    if property_id is not None:
        active = active.filter(F.col("property_id") == property_id)
    grid = active.select("unit_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))

    live = prune_bookings(bookings, end).filter(~F.col("is_deleted") & (F.col("check_out") > F.col("check_in"))
                           & (F.col("check_out") > F.lit(start)) & (F.col("check_in") <= F.lit(end)))
    live = live_bookings(live, ["unit_id", "check_in", "check_out", "first_name", "total_price"])
    covered = live.select(
        "unit_id", "booking_id", "check_in", "first_name", "total_price",
        F.explode(F.sequence(F.greatest("check_in", F.lit(start)),
                             F.least(F.date_sub("check_out", 1), F.lit(end)))).alias("day"))
    first = (covered.groupBy("unit_id", "day")
             .agg(F.min(F.struct("check_in", "booking_id", "first_name", "total_price")).alias("b")))

    cal = (grid.join(first, ["unit_id", "day"], "left")
           .join(_shown_rates(rates, start, end), ["unit_id", "day"], "left"))
    arrival = F.col("b.check_in") == F.col("day")
    booked = F.col("b.booking_id").isNotNull()
    return cal.select(
        "unit_id", "day", (F.dayofweek("day") - 1).alias("weekday"),
        (F.col("day") == F.lit(as_of)).alias("is_today"),
        F.col("b.booking_id").alias("booking_id"),
        F.coalesce(arrival, F.lit(False)).alias("is_arrival"),
        F.when(arrival, F.col("b.first_name")).alias("first_name"),
        F.when(arrival, F.round(F.nullif(F.col("b.total_price"), F.lit(0)), 0)).cast("decimal(12,0)")
        .alias("shown_price"),
        F.when(~booked, F.round(F.nullif(F.col("day_rate"), F.lit(0)), 0)).cast("decimal(12,0)")
        .alias("shown_rate"))


def rate_template(properties: DataFrame, units: DataFrame, rates: DataFrame, start: dt.date, end: dt.date,
                  unit_ids: Sequence[int] | None = None) -> DataFrame:
    """short_code, unit_label, rate_date, rate for each active unit and day of ``[start, end]``.

    The rate is the unit's stored rate that day (the newest row when stored
    twice), blank (NULL) when there is none or it is 0.
    """
    if start > end:
        raise ValueError("start must not be after end")
    chosen = units.filter(F.col("is_active"))
    if unit_ids is not None:
        chosen = chosen.filter(F.col("unit_id").isin(list(unit_ids)))
    grid = chosen.select("unit_id", "property_id", "unit_label",
                         F.explode(F.sequence(F.lit(start), F.lit(end))).alias("rate_date"))
    shown = _shown_rates(rates, start, end).withColumnRenamed("day", "rate_date")
    out = (grid.join(shown, ["unit_id", "rate_date"], "left")
           .join(properties.select("property_id", "short_code"), "property_id"))
    return (out.select("short_code", "unit_label", "rate_date",
                       F.nullif(F.col("day_rate"), F.lit(0)).cast("decimal(10,2)").alias("rate"))
            .orderBy("short_code", "unit_label", "rate_date"))


def write_rate_templates(template: DataFrame, out_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> None:
    """One CSV per property with header Unit,Date,Rate.

    Each property's rows go to one task, sorted by label then date; labels are
    quoted when needed (quotes doubled) and kept with their spaces; a blank
    rate is an empty cell.  Spark writes ``short_code=<code>/part-*.csv``; with
    ``start`` and ``end`` each file is then renamed
    ``<code>-rates-<start>-to-<end>.csv`` directly under ``out_dir``.
    """
    (template.repartition("short_code")
     .sortWithinPartitions("short_code", "unit_label", "rate_date")
     .select("short_code", F.col("unit_label").alias("Unit"), F.col("rate_date").alias("Date"),
             F.col("rate").alias("Rate"))
     .write.mode("overwrite").partitionBy("short_code")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("dateFormat", "yyyy-MM-dd")
     .csv(out_dir))
    if start is not None and end is not None:
        _name_template_files(template.sparkSession, out_dir, start, end)


def _name_template_files(spark, out_dir: str, start: dt.date, end: dt.date) -> None:
    """Move each property's single CSV up to ``<code>-rates-<start>-to-<end>.csv``.

    Only folders this write made (``short_code=...``) are touched; one
    listing per property, no data passes through the driver.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(root):
        name = folder.getPath().getName()
        if not (folder.isDirectory() and name.startswith("short_code=")):
            continue
        code = unquote(name[len("short_code="):])
        parts = [f.getPath() for f in fs.listStatus(folder.getPath()) if f.getPath().getName().endswith(".csv")]
        if len(parts) == 1:
            target = jvm.org.apache.hadoop.fs.Path(root, f"{code}-rates-{start.isoformat()}-to-{end.isoformat()}.csv")
            fs.rename(parts[0], target)
            fs.delete(folder.getPath(), True)


# Calendar from 2025-06-01 for twelve months, as of 2025-06-15, every property.
AVAILABILITY_CALENDAR_SQL = """
WITH g AS (
    SELECT u.unit_id, CAST(unnest(generate_series(DATE '2025-06-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM rental_units u WHERE u.is_active
),
live AS (SELECT DISTINCT booking_id, unit_id, check_in, check_out, first_name, total_price FROM bookings
         WHERE NOT is_deleted AND check_out > check_in),
cover AS (
    SELECT g.unit_id, g.day,
           arg_min(struct_pack(ci := b.check_in, id := b.booking_id, fn := b.first_name, p := b.total_price),
                   (b.check_in, b.booking_id)) AS b
    FROM g JOIN live b ON b.unit_id = g.unit_id AND b.check_in <= g.day AND g.day < b.check_out
    GROUP BY g.unit_id, g.day
),
r AS (SELECT unit_id, rate_date AS day, arg_max(nightly_rate, rate_id) AS rate FROM rates GROUP BY ALL)
SELECT g.unit_id, g.day, CAST(dayofweek(g.day) AS INTEGER) AS weekday, g.day = DATE '2025-06-15' AS is_today,
       c.b.id AS booking_id, coalesce(c.b.ci = g.day, false) AS is_arrival,
       CASE WHEN c.b.ci = g.day THEN c.b.fn END AS first_name,
       CASE WHEN c.b.ci = g.day THEN CAST(round(nullif(c.b.p, 0)) AS DECIMAL(12,0)) END AS shown_price,
       CASE WHEN c.b.id IS NULL THEN CAST(round(nullif(r.rate, 0)) AS DECIMAL(12,0)) END AS shown_rate
FROM g LEFT JOIN cover c USING (unit_id, day) LEFT JOIN r USING (unit_id, day)
"""

# Template for all active units over 2025.
RATE_TEMPLATE_SQL = """
WITH g AS (
    SELECT u.unit_id, u.property_id, u.unit_label,
           CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS rate_date
    FROM rental_units u WHERE u.is_active
),
r AS (SELECT unit_id, rate_date, arg_max(nightly_rate, rate_id) AS rate FROM rates GROUP BY ALL)
SELECT p.short_code, g.unit_label, g.rate_date, CAST(nullif(r.rate, 0) AS DECIMAL(10,2)) AS rate
FROM g JOIN lodging_properties p USING (property_id) LEFT JOIN r USING (unit_id, rate_date)
"""
