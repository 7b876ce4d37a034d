"""Where lineage-cutting checkpoints go, and how intermediate results are pinned.

The cluster names a shared, reliable folder in ``spark.checkpoint.dir``; that
setting is read from the session.  Only a local-mode session without one (a
laptop or a test run) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


# Session settings these jobs are written for.  The cluster owner applies them
# when building the session; the library itself never changes session state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job state and outputs under the checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark).rstrip('/')}/fleetlens/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a result is read several times (model training passes, scores
    read by two aggregates); a lost executor then re-reads the checkpoint
    rather than recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a compressed table under the checkpoint root, and read it from there.

    For large results: unlike a checkpoint's, a table's later readers only touch the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions by value so executors need not install the package.

    Used for the few modules whose functions run inside Python workers
    (isolation-forest growing and scoring, Holt-Winters fits).  Such modules
    import only NumPy and pandas at top level.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass  # already registered
