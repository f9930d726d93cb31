"""Lay the stored tables out for the queries that read them.

The queries filter bookings by stay dates, rates by date and the audit log by
entity type.  Writing each table partitioned on those columns lets Spark skip
whole folders (partition pruning), and sorting within files by the join keys
keeps Parquet row-group statistics tight for the remaining filters:

* bookings: by check-in year, sorted by unit and check-in;
* rates: by rate month, sorted by unit and date;
* audit_log: by entity type, sorted by entity id and change time;
* every other table as it is.

The tables keep their names, so every job runs unchanged on the new folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources.tables import TABLE_NAMES, read_table

# table -> (partition column, SQL expression deriving it or None, sort columns)
PARTITIONS = {
    "bookings": ("check_in_year", "year(check_in)", ["unit_id", "check_in"]),
    "rates": ("rate_month", "date_format(rate_date, 'yyyy-MM')", ["unit_id", "rate_date"]),
    "audit_log": ("entity_type", None, ["entity_id", "changed_at"]),
}


def organize_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Rewrite every stored table under ``out_dir``; returns the tables read back."""
    out = {}
    for name in TABLE_NAMES:
        df = read_table(spark, base_dir, name)
        path = os.path.join(out_dir, f"{name}.parquet")
        if name in PARTITIONS:
            part, derive, order = PARTITIONS[name]
            staged = df if derive is None else df.withColumn(part, F.expr(derive))
            # ranges split a partition value that holds much of the table over many tasks
            (staged.repartitionByRange(part, *order).sortWithinPartitions(part, *order)
             .write.mode("overwrite").partitionBy(part).parquet(path))
        else:
            df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out
