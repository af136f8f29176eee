"""Session settings the library relies on.

Months and lookback midnights are computed on zoneless timestamps, but any
zoned value (current_date, a cast) follows the session zone, so jobs pin it to
UTC. Adaptive execution lets Spark coalesce shuffle partitions, split skewed
partitions and choose broadcast joins from measured sizes at run time.
Streams keep keyed state (deduplicated ids, distinct pairs, open windows) in
the RocksDB state store, which holds it on local disk instead of the JVM heap
and checkpoints it incrementally; a query restarted from a checkpoint keeps
the provider recorded there.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that keep stream state, cut lineage or stage intermediate tables put
    them here, because every executor can reach it. When the setting is unset
    and Spark runs in local mode (a single machine, as in tests), a fresh
    local folder is made for the session; on a cluster an unset value is an
    error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    root = tempfile.mkdtemp(prefix="tablewatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run's intermediate data."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
