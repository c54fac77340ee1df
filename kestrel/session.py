"""Session setup, table loading and shared-folder helpers.

Every job in the library is a function of DataFrames. The helpers here only
build a session with sensible defaults, read the Parquet tables of a folder,
and find the shared folder where jobs may write intermediate tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookup tables up to this size are broadcast by Spark itself.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.ui.enabled": "false",
    # Streaming aggregates keep one entry per key; RocksDB keeps large key
    # sets off the JVM heap and checkpoints only changed state.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "kestrel", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach. Only a
    local session without the setting gets a fresh private folder, which is
    then registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint = spark.sparkContext.getCheckpointDir()
    if configured:
        if not checkpoint:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if checkpoint:
        return checkpoint
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new shared folder and read it back: cuts the lineage and survives lost executors."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer splits.

    A table stored as a few large row groups is read by a few tasks; for
    CPU-heavy row-local work (regex parsing, tokenizing, distance tests)
    one shuffle of the raw rows then keeps every core busy. Inputs that
    already arrive in enough splits, the usual case on a cluster, and
    streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= cores:
        return df
    # At most eight tasks per split read: enough to use idle cores without
    # cutting a small table into thousands of tiny tasks on a large cluster.
    return df.repartition(min(cores, 8 * max(splits, 1)))
