"""Session helpers: a tuned SparkSession and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Running totals and open windows live off-heap and spill to local disk,
    # with snapshots in the checkpoint, instead of in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Only settings that are not already present are applied, so cluster-wide
    configuration (for example ``spark.checkpoint.dir``) always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None and key not in (conf or {}):
            try:
                spark.conf.set(key, value)
            except Exception:
                # Static settings of an already running context stay as they are.
                pass
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged outputs and lineage cuts go below it, so that
    every executor (and a restarted driver) sees the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the scratch root."""
    return f"{scratch_root(spark)}/rillet-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str, compression: str | None = None):
    """Write ``df`` to a fresh folder under the scratch root and read it back.

    Cuts the lineage (and the size of the logical plan) of multi-step
    computations; the files sit on the shared scratch folder, so the result
    survives the loss of any executor. Shuffle files are removed with the write that
    needed them, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
