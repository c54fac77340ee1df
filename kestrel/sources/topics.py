"""Message topics through Spark's Kafka source and sink.

The Kafka connector must be on the classpath. Messages are read as string
key and value with their topic, partition and offset; publishing takes a
DataFrame with a ``value`` and optional ``key`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topics: list[str], earliest: bool = False,
               stream: bool = True, **extra: str) -> DataFrame:
    """Subscribe to ``topics``; key and value as strings, plus topic, partition and offset."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", "earliest" if earliest else "latest"))
    for k, v in extra.items():
        df = df.option(k, v)
    return df.load().select(F.col("key").cast("string"), F.col("value").cast("string"),
                            "topic", "partition", "offset")


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``value`` (and ``key`` when present) as strings to ``topic``.

    A streaming DataFrame needs ``checkpoint`` and returns the running query.
    """
    cols = [F.col("value").cast("string")] + ([F.col("key").cast("string")] if "key" in df.columns else [])
    out = df.select(*cols)
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
