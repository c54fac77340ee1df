"""Set-based operations on keyed tables.

A keyed table is a DataFrame with a unique key column. Point writes and
reads of a wide-column store become joins: every mutation returns a new
snapshot (write it with ``write.mode('overwrite')`` to a new location), and
every lookup is a semi or anti join against a DataFrame of keys, so batches
of any size run as one distributed job. Keys compare as UTF-8 bytes,
Spark's default string order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions.dates import format_times
from kestrel.operators.relational import project, rank_top_k


def upsert(table: DataFrame, updates: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Put ``updates`` into ``table``: per column, a non-null update wins, else the stored value.

    Keys present on one side only keep that side's row. ``table`` has a unique
    ``key``, and both have the same columns. Several updates of one key count
    as applied one after the other by ``order``, nulls first: each column takes
    its last non-null value. Without ``order`` the largest value wins.
    """
    cols = [c for c in table.columns if c != key]
    last = {c: F.max(F.when(F.col(c).isNotNull(), F.struct(*([F.col(order).alias("o")] if order else []),
                                                           F.col(c).alias("v"))))["v"] for c in cols}
    t, u = table.alias("t"), updates.groupBy(key).agg(*(v.alias(c) for c, v in last.items())).alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    return joined.select(F.coalesce(F.col(f"u.{key}"), F.col(f"t.{key}")).alias(key),
                         *[F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c) for c in cols])


def get_rows(table: DataFrame, keys: DataFrame, key: str, columns: list[str] | None = None,
             keys_col: str | None = None) -> DataFrame:
    """Rows of ``table`` whose key is in ``keys``; unknown keys give nothing."""
    k = keys.select(F.col(keys_col or key).alias(key))
    rows = table.join(k, key, "left_semi")
    return project(rows, [key, *columns]) if columns else rows


def has_rows(table: DataFrame, keys: DataFrame, key: str, keys_col: str) -> DataFrame:
    """One row per distinct requested key with ``present`` = whether ``table`` holds it."""
    req = keys.select(keys_col).distinct()
    held = table.select(F.col(key).alias(keys_col)).distinct().withColumn("present", F.lit(True))
    return (req.join(held, keys_col, "left")
            .select(keys_col, F.coalesce("present", F.lit(False)).alias("present")))


def delete_rows(table: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None) -> DataFrame:
    """``table`` without the rows whose key is in ``keys``."""
    return table.join(keys.select(F.col(keys_col or key).alias(key)), key, "left_anti")


def scan_columns(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Key and ``columns`` for rows holding at least one of them."""
    return table.select(key, *columns).dropna(how="all", subset=columns)


def scan_prefix(table: DataFrame, key: str, prefix: str, limit: int | None = None) -> DataFrame:
    """Rows whose key starts with ``prefix`` in key order, optionally only the first ``limit``.

    The limited form keeps only ``limit`` rows per partition before the final
    merge; ``pos`` numbers the result from 1.
    """
    rows = table.where(F.col(key).startswith(prefix))
    if limit is None:
        return rows.orderBy(key)
    return rank_top_k(rows, [F.col(key)], limit, "pos")


def scan_range(table: DataFrame, key: str, start: str, stop: str | None = None) -> DataFrame:
    """Rows with ``start <= key < stop``; no upper bound when ``stop`` is None."""
    cond = F.col(key) >= start
    if stop is not None:
        cond = cond & (F.col(key) < stop)
    return table.where(cond)


def update_where(table: DataFrame, cond: Column, values: dict[str, object]) -> DataFrame:
    """Set ``values`` on the rows where ``cond`` is true; a null condition does not match."""
    hit = F.coalesce(cond, F.lit(False))
    return table.select(*[F.when(hit, F.lit(values[c])).otherwise(F.col(c)).alias(c)
                          if c in values else F.col(c) for c in table.columns])


def delete_where(table: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true (null counts as not true)."""
    return table.where(~F.coalesce(cond, F.lit(False)))


def to_cells(table: DataFrame, key: str, columns: list[str], family: str = "info",
             version: str = "updated_at") -> DataFrame:
    """One cell (key, family, qualifier, value, version) per non-null column value."""
    stacked = table.select(
        key, F.col(version).alias("version"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"),
                                     F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("cell"))
    return (stacked.where(F.col("cell.value").isNotNull())
            .select(key, F.lit(family).alias("family"), F.col("cell.qualifier").alias("qualifier"),
                    F.col("cell.value").alias("value"), "version"))


def from_cells(cells: DataFrame, key: str, qualifiers: list[str] | dict[str, str],
               family: str | None = None) -> DataFrame:
    """Typed rows from cells: each qualifier's value at its latest version, null if absent.

    ``qualifiers`` may map each name to its type; a value that is not of the
    type gives null. With ``family`` only that family's cells count.
    """
    # One partially aggregated pass: per qualifier, the value at the highest
    # version among that qualifier's cells (other cells give null orderings).
    q = F.col("qualifier")
    types = qualifiers if isinstance(qualifiers, dict) else {name: "string" for name in qualifiers}
    return (cells if family is None else cells.where(F.col("family") == family)).groupBy(key).agg(*[
        F.max_by(F.when(q == name, F.col("value")), F.when(q == name, F.col("version"))).try_cast(kind).alias(name)
        for name, kind in types.items()])


def restore_records(cells: DataFrame, key: str, families: dict[str, str]) -> DataFrame:
    """One record per key with a struct for every column family, from the latest version of each cell.

    ``families`` maps each family to its fields and types, as in ``"a long, b string"``.
    A field without a cell is null, and so is a whole family without any cell.
    """
    latest, records = [], []
    for family, fields in families.items():
        names = []
        for field in StructType.fromDDL(fields):
            held = (F.col("family") == family) & (F.col("qualifier") == field.name)
            names.append((f"{family}:{field.name}", field))
            latest.append(F.max_by(F.when(held, F.col("value")), F.when(held, F.col("version"))).alias(names[-1][0]))
        values = [F.col(f"`{name}`") for name, _ in names]
        typed = F.struct(*(v.try_cast(f.dataType).alias(f.name) for v, (_, f) in zip(values, names)))
        records.append(F.when(F.coalesce(*values).isNotNull(), typed).alias(family))
    return cells.groupBy(key).agg(*latest).select(key, *records)


def export_family(cells: DataFrame, key: str, family: str, sep: str = "\t") -> DataFrame:
    """Per key: the family's values in qualifier order, and the text line key<sep>values."""
    per_key = (cells.where(F.col("family") == family).groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct("qualifier", "value"))).alias("cells")))
    values = F.transform("cells", lambda c: c["value"])
    return per_key.select(key, values.alias("values")).withColumn(
        "line", F.concat_ws(sep, F.col(key), F.array_join("values", sep)))


def bucket_by_split_keys(df: DataFrame, key: str, split_keys: list[str]) -> DataFrame:
    """Add ``bucket`` = number of split keys ``<=`` the key (byte order)."""
    bucket = sum((F.col(key) >= F.lit(k)).cast("int") for k in split_keys)
    return df.withColumn("bucket", bucket.cast("int") if split_keys else F.lit(0))


def bulk_load(df: DataFrame, key: str, path: str, split_keys: list[str] | None = None) -> DataFrame:
    """Write ``df`` range-split by key and sorted within each split; returns the written rows.

    With ``split_keys`` the splits are fixed, and a large one is a group of
    sorted files that do not overlap. Otherwise Spark samples the boundaries,
    as many as the session's shuffle partitions. Rows lie under ``path/bucket=N``.
    """
    if split_keys is not None:
        bucketed = bucket_by_split_keys(df, key, split_keys).repartitionByRange("bucket", key)
    else:
        bucketed = df.repartitionByRange(key).withColumn("bucket", F.spark_partition_id())
    bucketed.sortWithinPartitions("bucket", key).write.mode("overwrite").partitionBy("bucket").parquet(path)
    return df.sparkSession.read.schema(bucketed.schema).parquet(path)


def with_row_key(df: DataFrame, id_col: str, ts_col: str | None = None, reverse: bool = False,
                 name: str = "row_key") -> DataFrame:
    """Add a store key: ``id_yyyyMMddHHmmss`` from ``ts_col``, or the id's digits reversed."""
    ident = F.col(id_col).cast("string")
    if reverse:
        return df.withColumn(name, F.reverse(ident))
    return df.withColumn(name, F.concat(ident, F.lit("_"),
                                        format_times(F.col(ts_col), "yyyyMMddHHmmss")))
