"""Session helpers: sensible defaults and the shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every examforge job relies on; cluster launchers may override them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Target size of shuffle partitions after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Batch jobs serve no web page.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "examforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with examforge's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster names shared storage.
    Jobs never fall back to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir (or pass an explicit output path)")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/examforge/{name}-{uuid.uuid4().hex[:12]}"
