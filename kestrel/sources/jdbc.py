"""Relational databases over JDBC: parallel range-split reads and bounded-parallel writes.

Spark's JDBC source needs the database's driver jar on the classpath; the
functions only assemble the reader and writer. A split read issues one
query per partition with a ``WHERE column >= lo AND column < hi`` stride;
the bounds set the stride only and never filter rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 10, fetch_size: int = 10_000) -> DataFrame:
    """Whole-table read, or ``partitions`` range splits on a numeric column."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, partitions: int = 10,
               column_types: str | None = None, batch_size: int = 1_000) -> None:
    """Append to or overwrite a table with at most ``partitions`` concurrent connections.

    The table is created if absent; ``column_types`` (e.g. ``"tag2 VARCHAR(64)"``)
    sets the created column types.
    """
    writer = (df.coalesce(partitions).write.format("jdbc").mode(mode).option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def transfer_table(spark: SparkSession, source_url: str, source_table: str, target_url: str,
                   target_table: str, split_column: str, lower: int, upper: int,
                   partitions: int = 10, mode: str = "append",
                   source_properties: dict[str, str] | None = None,
                   target_properties: dict[str, str] | None = None) -> None:
    """Copy a table between databases: parallel range-split read, bounded-parallel write."""
    df = read_jdbc(spark, source_url, source_table, source_properties, split_column, lower, upper,
                   partitions)
    write_jdbc(df, target_url, target_table, mode, target_properties, partitions)
