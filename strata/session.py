"""Session settings the jobs are designed for.

The jobs never hard-code partition counts or join strategies: they rely on
adaptive query execution to size shuffles from runtime statistics, to turn
joins with small measured sides into broadcasts, and to split skewed join
partitions. ``cluster_conf`` gathers those settings for a large cluster;
``build_session`` applies them to a new session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def cluster_conf(shuffle_partitions: int = 4000, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for runs over very large inputs: many initial shuffle
    partitions that AQE coalesces toward 256 MB, skew-join splitting, large
    scan splits, UTC session time (the extracts' times are UTC) and the
    shared folder for intermediate tables."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(app_name: str = "strata", conf: Mapping[str, str] | None = None, master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (conf or cluster_conf()).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
