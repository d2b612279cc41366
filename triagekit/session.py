"""Spark session helpers.

Jobs never create their own temporary folders: reliable checkpoints and the
versioned stores live under the shared folder named by ``spark.checkpoint.dir``
(or ``triagekit.store.root`` when given), so any executor or a restarted driver
can read them back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "triagekit.store.root"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "triagekit", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # One machine runs every executor, so its own scratch space is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def store_root(spark: SparkSession) -> str:
    """Root folder of the versioned stores used by jobs that take no explicit root."""
    configured = spark.conf.get(STORE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/triagekit-store"


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, empty store folder for one run of a job (never reused, never deleted)."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
