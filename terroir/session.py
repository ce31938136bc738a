"""Session helpers: building a session and finding the shared work folder.

Jobs that materialise intermediate results (checkpoints, written tables,
streaming progress) put them under the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting points at shared storage
(HDFS, object store); it is read from the session and never replaced.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "terroir",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    Adaptive execution stays on so that join strategy (broadcast versus
    shuffle) is chosen from measured sizes at run time, skewed join partitions
    are split, and small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    option = spark.sparkContext._jsc.sc().getCheckpointDir()
    return option.get() if option.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a home and return the work folder.

    The folder comes from ``spark.checkpoint.dir``. If the context has no
    checkpoint directory yet but the setting exists, the context is pointed
    at it. Without the setting, a single-machine (``local``) session gets a
    fresh temporary folder; any other session is refused, because a
    machine-local folder would not survive the loss of a node.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured is None:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured is None and _context_checkpoint_dir(spark) is None:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="terroir-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if _context_checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured or _context_checkpoint_dir(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate outputs."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
