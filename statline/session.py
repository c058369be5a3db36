"""Session construction and the shared working folder.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage on a real
cluster. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every statline session uses: adaptive execution (coalescing,
# skew-join splitting and rebalance of skewed writes), UTC session time and a
# RocksDB state store for the streaming jobs, whose state grows with the data;
# checkpoint files are removed once nothing refers to them.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "statline", **conf: str) -> SparkSession:
    """Create or reuse a session with statline's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary folder only
    for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running statline jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statline-"))
    return sc.getCheckpointDir()


def new_work_root(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
