"""Spark session settings and shared storage locations.

The engine keeps every heavy step inside Spark. Lineage is cut with reliable checkpoints
in the folder the cluster names in ``spark.checkpoint.dir``; a private folder is created
only when the session has none and runs in local mode (tests, single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins and aggregations from
# runtime sizes and splits skewed join partitions (one clock-in account can hold a large
# share of all shifts).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

OUTPUT_DIR_CONF = "spark.punchclock.outputDir"


def build_session(master: str = "local[*]", app_name: str = "punchclock", **conf) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, created privately only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="punchclock-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables when no destination is given."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/punchclock-tables"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the output root for one run's tables."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
