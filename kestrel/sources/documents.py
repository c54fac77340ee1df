"""Document collections: MongoDB through Spark's connector, or JSON folders offline.

With the MongoDB Spark connector on the classpath, ``fmt='mongodb'`` reads
and writes a collection; read preferences and other connector settings are
passed as options. Without it, a folder of JSON-lines files stands in for
the collection, and an upsert on ``_id`` is a set-based merge that writes a
new snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.files import read_json_lines


def document_options(uri: str, database: str, collection: str,
                     read_preference: str | None = None, **extra: str) -> dict[str, str]:
    """Connector options for one collection, with an optional read preference."""
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    if read_preference:
        opts["readPreference.name"] = read_preference
    opts.update(extra)
    return opts


def read_documents(spark: SparkSession, options: dict[str, str] | None = None,
                   path: str | None = None, schema: str | None = None) -> DataFrame:
    """A collection through the connector (``options``) or a JSON-lines folder (``path``)."""
    if options is not None:
        reader = spark.read.format("mongodb").options(**options)
        return (reader.schema(schema) if schema else reader).load()
    return read_json_lines(spark, path, schema)


def write_documents(df: DataFrame, options: dict[str, str] | None = None, path: str | None = None,
                    mode: str = "append", existing: DataFrame | None = None,
                    key: str = "_id") -> None:
    """Save rows as documents: connector upserts on ``_id``, or a folder of JSON lines.

    Offline, ``mode`` is that of the folder ``path``: "append" adds documents and
    "overwrite" replaces the folder. With ``existing``, documents whose key appears
    in ``df`` are replaced by the new rows and the whole is written to ``path``,
    which must not be the folder ``existing`` was read from. Of several new rows
    with one key, the one with the largest values (in column order) stays.
    """
    if options is not None:
        (df.write.format("mongodb").mode(mode).options(**options)
         .option("operationType", "replace").option("idFieldList", key).save())
        return
    if existing is None:
        df.write.mode(mode).json(path)
        return
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max(F.struct(*others)).alias("d")).select(key, "d.*")
    merged = existing.join(latest.select(key), key, "left_anti").unionByName(latest, allowMissingColumns=True)
    merged.write.mode("overwrite").json(path)

