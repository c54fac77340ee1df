"""SQL over registered views, and warehouse table lifecycle.

Tables are Parquet folders, optionally registered in Spark's catalog.
``run_sql`` binds parameters through Spark's own parameter markers, so
values are never spliced into the SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict | None = None,
            views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``text`` with named parameters (``:name``) over ``views`` registered as temp views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def create_table(spark: SparkSession, name: str, schema: str, path: str | None = None,
                 replace: bool = False) -> None:
    """Create a Parquet table; an existing one is kept unless ``replace``, which starts with no rows."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if path:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{location}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog holds ``name``."""
    return spark.catalog.tableExists(name)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Names of the catalog's tables, as a DataFrame."""
    rows = [(t.name, t.tableType, bool(t.isTemporary)) for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "name string, table_type string, is_temporary boolean")
