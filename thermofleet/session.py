"""Session settings and the shared work folder.

All times are UTC: ``date_trunc`` and ``to_date`` follow the session time zone, so every
job pins ``spark.sql.session.timeZone`` to UTC before it builds a plan.

Jobs that must write (versioned configuration, appended readings, stream checkpoints)
write under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or ``SparkContext.getCheckpointDir``). Each run takes a fresh
sub-folder, so nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "thermofleet", **extra: str) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every bucket rule assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Where none is set, a session that runs on this machine alone gets a new temporary folder;
    on a cluster this raises, since executors would each write to their own disk.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write need a shared folder")
        root = tempfile.mkdtemp(prefix="thermofleet-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/thermofleet/{job}/{uuid.uuid4().hex}"
