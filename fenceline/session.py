"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffles, splits skewed
# join partitions (hot sales sites, the placeholder device address) and turns
# sort-merge joins into broadcast joins when a side proves small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fenceline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Uses the cluster's ``spark.checkpoint.dir``. When the session has none, a
    folder under the catalog warehouse (shared storage on a cluster) is set as
    the session's checkpoint folder and returned.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect: only the session configuration is visible.
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_fenceline_checkpoints"
    if sc is None:
        return configured.rstrip("/")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_name(prefix: str) -> str:
    """A unique table or folder name for one run's intermediate output."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
