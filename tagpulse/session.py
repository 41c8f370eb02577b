"""Session helpers: building a session and locating shared working folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tagpulse", master: str | None = None) -> SparkSession:
    """A session configured for the trend jobs: UTC time, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``.  Only a local run that has
    none gets a fresh local folder, so that ``DataFrame.checkpoint`` and
    streaming checkpoints have somewhere to go.  On a cluster each machine
    would write to its own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_dir(current)
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of {sc.master} share")
        configured = tempfile.mkdtemp(prefix="tagpulse-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def _parent_of_context_dir(path: str) -> str:
    # SparkContext appends a per-application UUID folder to the configured dir.
    return path.rstrip("/").rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's outputs and stream checkpoints."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/tagpulse-runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
