"""Write a job's tables together, once.

A change job yields several tables from one deterministic change set (the new
snapshot, its audit rows, the rejects).  They are written under one run
folder, and a ``_COMMITTED`` marker is created only after every table is
complete.  Readers use a run only when the marker exists; a rerun of a
committed run reads the tables back instead of applying the changes again, and
a rerun after a stop overwrites the partial tables and commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, run_dir: str) -> bool:
    fs, p = _fs_path(spark, f"{run_dir.rstrip('/')}/{MARKER}")
    return fs.exists(p)


def committed_table(spark: SparkSession, run_dir: str, name: str) -> DataFrame | None:
    """A table of a committed run, or None where the run still has to be made."""
    return spark.read.parquet(f"{run_dir.rstrip('/')}/{name}") if is_committed(spark, run_dir) else None


def write_together(spark: SparkSession, run_dir: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write every table under ``run_dir`` and commit; return them read back."""
    root = run_dir.rstrip("/")
    if not is_committed(spark, root):
        for name, df in tables.items():
            writer = df.write.mode("overwrite")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{root}/{name}")
        fs, marker = _fs_path(spark, f"{root}/{MARKER}")
        fs.create(marker, True).close()
    return {name: spark.read.parquet(f"{root}/{name}").select(*df.columns) for name, df in tables.items()}
