"""Session settings and shared storage locations.

Stage tables, model tables, stream checkpoints and lineage cuts all live under
the folder the cluster names in ``spark.checkpoint.dir``; jobs read it from the
session and never invent a machine-local folder of their own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size: adaptive execution coalesces
# small shuffle partitions toward the advisory size, splits skewed join partitions
# and turns joins with a small measured side into broadcast joins at run time. On a
# large cluster set spark.sql.shuffle.partitions to about the shuffled bytes divided
# by the advisory size; adaptive execution then merges what turns out small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "courtcast", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh temporary folder. On a cluster executors and
    driver share no local folder, so there the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            folder = tempfile.mkdtemp(prefix="run-")
        if not folder:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder with "
                "SparkContext.setCheckpointDir or the spark.checkpoint.dir setting")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def unique_name(prefix: str) -> str:
    """A folder name that no earlier run has used."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/courtcast/{unique_name(name)}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
