"""Session settings the jobs are written for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock (all stored times are zone-less
# UTC), adaptive execution for runtime join choice, partition coalescing and
# skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Starting points for a large cluster (tens of terabytes): adaptive execution
# sizes shuffles from a generous initial count toward 256 MB partitions, splits
# skewed join partitions early, broadcasts only sides it has measured under
# 64 MB, and keeps streaming state in RocksDB.  Tune the partition count to
# about (largest shuffle bytes / 256 MB).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lodgeflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or -- on a local master only -- a fresh scratch folder.

    A cluster must name a shared folder; a local session (tests, a laptop) may
    run without one, and then gets its own folder for this session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    import tempfile
    root = tempfile.mkdtemp(prefix="lodgeflow-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


_open_scopes: list[list[str]] = []


def intermediate_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the checkpoint root, for data that a job stores on its way to a result."""
    path = f"{ensure_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    for made in _open_scopes:
        made.append(path)
    return path


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, what jobs stored on their way to results within it.

    Results are read lazily from such data, so write them before the block ends.  Nothing made before
    the block or by another process is touched.  If the block fails, its data stays for inspection.

        with intermediates_removed(spark):
            corpus_pipeline.run(spark, base).write.parquet(target)
    """
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes[:] = [scope for scope in _open_scopes if scope is not made]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in made:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the checkpoint folder and continue from the stored copy.

    Used where several outputs branch from one intermediate result: each branch
    then reads the stored rows instead of re-running the plan that made them.
    The copy survives executor loss, unlike a cached or locally checkpointed one.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/lineage")
    return df.checkpoint(eager=True)
