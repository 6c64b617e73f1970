"""Spark session settings and the location of stored tables."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing and skew-join
# splitting), UTC dates and Arrow batches for the few pandas stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "empirica", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (the cluster setting) or the context's
    checkpoint directory.  When neither is set, a local session uses its table
    folder (``spark.sql.warehouse.dir``); on a cluster that is an error, as
    executors could not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/empirica"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Spark's checkpointing at the shared folder when it is unset."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


_SHIPPED: set[str] = set()


def _local_folder(root: str) -> str | None:
    """The filesystem path of ``root`` when it is one (no scheme or file:)."""
    if root.startswith("file://"):
        return root[len("file://"):]
    if root.startswith("file:"):
        return root[len("file:"):]
    return None if "://" in root else root


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    The pandas stages (grouped model fits, per-partition predictions) run
    package functions inside tasks.  Like ``--py-files``, the package is
    zipped once per application and added with ``addPyFile``, so executors
    fetch it however they were started.  The archive goes to the shared
    checkpoint folder when that is a mounted path; for a remote store (such
    as ``hdfs://``) it is built beside the Spark driver, which serves it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    shared = _local_folder(checkpoint_root(spark))
    if shared is not None:
        out = os.path.join(shared, "code", sc.applicationId)
        os.makedirs(out, exist_ok=True)
    else:
        out = tempfile.mkdtemp(prefix="empirica-code-")
    archive = shutil.make_archive(os.path.join(out, "empirica"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
