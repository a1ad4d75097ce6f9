"""Session construction and the shared work folder.

Streaming checkpoints, landed tables and lineage cuts go under the folder named by
``spark.checkpoint.dir``. On a cluster that folder is shared storage; the library never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC session time and AQE."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "(for example with SparkContext.setCheckpointDir) before running streaming jobs")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidewater/{purpose}/{uuid.uuid4().hex}"

