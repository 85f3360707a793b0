"""Where jobs keep their files: the catalog warehouse and the shared checkpoint folder.

Both locations come from the session, so on a cluster they are the shared storage the
cluster names. A checkpoint folder is set only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session (``spark.checkpoint.dir``); when unset,
    a folder under the warehouse is used."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for job state that must survive the
    loss of an executor or a restart (stream progress, quarantine tables)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "retailstar", *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
