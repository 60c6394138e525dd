"""Session settings the library relies on, and a local session builder.

The library itself only needs the session time zone to be UTC for rendering
and a checkpoint folder for streaming state and intermediate tables. On a
cluster both come from the cluster's own configuration; the builder here is
for running on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "textdex", checkpoint: str | None = None
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.
    ``checkpoint`` names the checkpoint folder (spark.checkpoint.dir)."""
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TEXTDEX_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or, failing
    that, the context's checkpoint directory).

    Streaming checkpoints and intermediate tables go below it, so a lost
    executor or a restarted job finds them again. A cluster must set it; a
    session on one machine gets a fresh temporary folder if it has none."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        d = tempfile.mkdtemp(prefix="textdex-")  # one machine: any folder is shared
        sc.setCheckpointDir(d)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate data")
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh location below the checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark)}/textdex/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> str:
    """Point DataFrame.checkpoint() at the session's checkpoint folder when
    the context has none yet; returns the folder."""
    d = checkpoint_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{d}/rdd")
    return d
