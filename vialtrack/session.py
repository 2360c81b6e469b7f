"""Session settings and the shared work folder.

The jobs rely on adaptive query execution: joins against small lookup tables
become broadcast joins only when Spark's size check passes, skewed join keys
(a pool visit can hold a large share of all specimens) are split at run time,
and shuffle partitions are coalesced after each stage.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the plans are designed for.  Each is applied only when
# the session has not set it, so cluster-wide choices win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` entries the session has not set yet."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and snapshots below it, so every executor
    and a restarted driver can read them.  Where it is not set, a session on
    this machine alone gets a temporary folder; a cluster has to name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # getCheckpointDir() names a per-application sub-folder.
            configured = current.rsplit("/", 1)[0]
    if not configured and re.match(r"local(\[|$)", spark.sparkContext.master):
        configured = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint dir>/vialtrack``."""
    return "/".join([checkpoint_dir(spark), "vialtrack", *parts])


def new_run_id() -> str:
    """A fresh identifier for one run's output folders."""
    return uuid.uuid4().hex
