"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local scratch space: durable outputs, stream progress and
lineage checkpoints all live under one *output root* that the cluster names.  That root is
``spark.checkpoint.dir`` when the session sets it; otherwise the SQL warehouse folder,
which is shared storage on a cluster and ``./spark-warehouse`` on a laptop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark delete checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large streaming state (dedup keys, per-customer totals) belongs off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tablewright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def default_parallelism(spark: SparkSession, fallback: int = 8) -> int:
    """Cores available to the session (falls back when the context is not reachable)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return fallback


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: spark.checkpoint.dir, else the warehouse."""
    root = _conf(spark, "spark.checkpoint.dir") or _conf(spark, "spark.sql.warehouse.dir")
    if not root:
        root = "spark-warehouse"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, honouring the cluster's setting.

    The session's own ``spark.checkpoint.dir`` wins; only when nothing is set does the
    job point checkpoints at a ``_checkpoints`` folder below the output root.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext use the server's configured folder.
        return configured or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def stable(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a result feeds several later jobs and must not be recomputed differently
    (numbering, iterative joins), and to survive executor loss without a long recompute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
