"""Session helpers: where jobs keep their tables, checkpoints and quarantine.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach what they write and a
lost executor loses nothing.  Each run takes its own sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set (local runs)."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    In local mode with no checkpoint folder set, a new temporary folder is
    set as the checkpoint folder first; on a cluster the setting is required.
    """
    try:
        base = shared_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.partition("[")[0] == "local":
            raise
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return f"{base}/salvo/{job}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "salvo", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned like the cluster defaults the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
