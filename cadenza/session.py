"""Session settings every job relies on, and where jobs keep their files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Spark settings the jobs assume. Day boundaries are UTC days, so the session zone must be UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A task keeps the groups of its input in memory, so larger tables get more tasks, not larger ones.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

#: Setting naming the shared folder under which jobs write their tables and files.
ROOT_SETTING = "spark.cadenza.root"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job output.

    Taken from ``spark.cadenza.root`` when set; otherwise a ``cadenza`` folder inside the
    session's SQL warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cadenza"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it. When the session does not
    name one, a folder below the shared storage root is used and recorded in the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: keep checkpoints beside the job output, which lives on shared storage.
        path = f"{storage_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(base: str, name: str) -> str:
    """A fresh folder name below ``base`` for one run of ``name``."""
    return f"{base}/{name}/run-{uuid.uuid4().hex[:12]}"
