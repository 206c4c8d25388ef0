"""Spark session settings the library relies on.

Times in the data are wall-clock ``timestamp_ntz`` values and all time
arithmetic in the library is zone-free, but pinning the session zone to
UTC keeps any ``timestamp`` values that appear in results stable.
Adaptive execution is what keeps the joins healthy at scale: it turns
small lookups into broadcasts from runtime sizes, coalesces tiny shuffle
partitions and splits skewed join partitions (a handful of products and
one seller carry a large share of all order lines).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen order ids, running groups) lives in RocksDB,
    # off the JVM heap and spilling to local disk, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "salesmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given.  On a cluster, size ``spark.sql.shuffle.partitions`` so that one
    partition of the largest shuffle fits in executor memory; adaptive
    execution then coalesces the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    Reads the context's checkpoint folder or ``spark.checkpoint.dir``.
    Only a local session (tests, a laptop) without one gets a fresh
    private folder; on a cluster a missing setting is an error, because
    a machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *parts])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under the checkpoint folder that no earlier run has used."""
    return scratch_path(spark, f"{prefix}-{os.getpid()}-{os.urandom(6).hex()}")
