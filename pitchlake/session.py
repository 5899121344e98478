"""A SparkSession configured for the pitch jobs when none is supplied."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pitchlake") -> SparkSession:
    """A session with adaptive execution on, the web UI off and RocksDB stream state.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    so that one partition fits an executor's memory (roughly input bytes / 128 MB).
    Stream state (one entry per pitch key for the streaming fact) lives in
    RocksDB on executor disk instead of the JVM heap.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
