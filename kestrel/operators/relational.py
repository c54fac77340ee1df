"""Relational building blocks: filters, joins, aggregates, windows, sorts and set operations.

These are thin, named compositions of DataFrame operations that keep the
semantics the jobs rely on explicit (null handling, tie-breaks, which
duplicates stay). Two of them avoid the single-task shapes a naive window
would give at scale:

* ``with_global_position`` numbers rows in a global order with one range
  partitioned sort and a per-partition offset table, instead of a window
  without partition keys (which moves every row into one task).
* ``running_total`` splits each key's history into time buckets, so a key
  holding a third of the rows is spread over many tasks; the running sum is
  the sum of earlier buckets plus the running sum inside the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def project(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Pick columns by name or 0-based position."""
    names = [df.columns[c] if isinstance(c, int) else c for c in columns]
    return df.select(*names)


def drop_sentinels(df: DataFrame, sentinels: dict[str, list], required: Sequence[str] = ()) -> DataFrame:
    """Turn marker values into nulls, then drop rows missing a required column."""
    out = df.select(*[F.when(~F.col(c).isin(sentinels[c]), F.col(c)).alias(c) if c in sentinels
                      else F.col(c) for c in df.columns])
    return out.dropna(subset=list(required)) if required else out


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true; a null condition drops the row."""
    return df.where(condition)


def filter_time_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= col < end``; null times never qualify."""
    return df.where((F.col(col) >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col(col) < F.lit(end).cast("timestamp_ntz")))


def label_codes(col: Column, mapping: dict, default: str | None = None) -> Column:
    """Label a code through ``mapping``; other codes get ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    label = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(label, F.lit(default)) if default is not None else label


def assign_bands(col: Column, bounds: tuple[float, float] = (20, 50),
                 labels: tuple[str, str, str] = ("low", "mid", "high")) -> Column:
    """'low' up to the first bound, 'mid' up to the second, 'high' above; null stays null."""
    lo, hi = bounds
    return (F.when(col <= lo, labels[0]).when(col <= hi, labels[1])
            .when(col > hi, labels[2]))


def equi_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Inner many-to-many join: every pair of rows with equal keys."""
    return left.join(right, F.col(left_on) == F.col(right_on), "inner")


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join ``facts`` to a lookup table, which Spark broadcasts as long as its measured size allows."""
    return facts.join(lookup, on, how)


def undominated_rows(df: DataFrame, key: str, score: str) -> DataFrame:
    """Rows whose score equals the best score of their key; ties all stay.

    The best scores are a partially aggregated group-by, broadcast back
    when they are few, so no key is ever gathered into one task.
    """
    best = df.groupBy(key).agg(F.max(score).alias("_best")).withColumnRenamed(key, "_k")
    joined = df.join(best, df[key].eqNullSafe(F.col("_k")))
    return joined.where(F.col(score) == F.col("_best")).drop("_best", "_k")


def rank_within(df: DataFrame, keys: Sequence[str], score: str, name: str = "rank") -> DataFrame:
    """Competition rank by descending ``score`` within ``keys``: 1 + rows strictly higher.

    Computed from the per-score histogram of each key (small: one row per
    distinct score), so a hot key does not have to be sorted in one task.
    """
    hist = df.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")) \
        .drop("_n")
    parts = [*keys, score]
    ranks = ranks.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(parts)], name)
    joined = df.join(ranks, [df[c].eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(parts)])
    return joined.drop(*[f"_r{i}" for i in range(len(parts))])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    Spark plans the ``row_number() <= n`` filter with a group limit applied
    before the shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def group_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """All rows of each key as a list of structs sorted by ``order`` (repeats stay)."""
    cols = [order] + [c for c in df.columns if c != order]
    packed = F.sort_array(F.collect_list(F.struct(*cols)))
    return df.groupBy(key).agg(packed.alias("_rows")).select(
        key, F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in df.columns]))
        .alias("rows"))


def sorted_once(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows in a total ``order``, checkpointed to the shared folder so that every later read sees the same partitions."""
    shared_dir(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def with_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row of ``sorted_once``, or of those that a filter left of them.

    Each task numbers its own rows and adds the number of rows before its
    partition; these offsets are one row per partition.
    """
    sorted_ = df.withColumns({"_p": F.spark_partition_id(), "_i": F.monotonically_increasing_id()})
    # One (count, first id) pair per partition, turned into a literal array
    # indexed by partition rather than a global window.
    counts = sorted_.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"), F.min("_i").alias("_first"))
    offset, shifts = 0, []
    for row in counts.orderBy("_p").collect():
        shifts += [0] * (row["_p"] - len(shifts)) + [offset - row["_first"]]
        offset += row["_c"]
    shift = F.array(*map(F.lit, shifts))[F.col("_p")] if shifts else F.lit(0)
    return sorted_.withColumn(name, F.col("_i") + shift + 1).drop("_p", "_i")


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in a total ``order``."""
    return with_position(sorted_once(df, order), name)


def running_total(df: DataFrame, key: str, order: Sequence[str], value: str,
                  bucket: Column, name: str = "running") -> DataFrame:
    """Running sum of ``value`` per ``key`` after every row, in ``order``.

    Rows tied on all of ``order`` share one total; null values add nothing.
    ``bucket`` must be non-decreasing along ``order`` (for a time order, the
    day of the time): each (key, bucket) is summed on its own and shifted by
    the totals of the key's earlier buckets.
    """
    keyed = df.withColumn("_b", bucket)
    ties = keyed.groupBy(key, "_b", *order).agg(F.sum(value).alias("_v"))
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ties = ties.withColumn("_in", F.sum("_v").over(in_bucket))
    buckets = ties.groupBy(key, "_b").agg(F.sum("_v").alias("_bt"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_off", F.sum("_bt").over(before)).drop("_bt")
    parts = [key, "_b", *order]
    totals = ties.join(buckets.withColumnsRenamed({key: "_bk", "_b": "_bb"}),
                       [ties[key].eqNullSafe(F.col("_bk")), ties["_b"].eqNullSafe(F.col("_bb"))]).select(
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(parts)],
        (F.coalesce(F.col("_off"), F.lit(0.0)) + F.coalesce(F.col("_in"), F.lit(0.0))).alias(name))
    cond = [F.col(c).eqNullSafe(F.col(f"_t{i}")) for i, c in enumerate(parts)]
    return keyed.join(totals, cond).select(*df.columns, name)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; null is a value of its own."""
    return df.select(*cols).distinct()


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """All rows of several inputs with the same columns; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def first_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(n)


def format_rows(df: DataFrame, template: str, cols: Sequence[str], name: str = "line") -> DataFrame:
    """Render ``template`` (``%s`` placeholders) over ``cols``; null renders as 'null'."""
    args = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return df.withColumn(name, F.format_string(template, *args))



def rank_top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in a leading ``name`` column.

    ``limit`` keeps k rows per task before the final merge; the k survivors
    sit in one partition, sorted, and are numbered there without a window.
    """
    top = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top.select((F.monotonically_increasing_id() + 1).cast("int").alias(name), *df.columns)


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  name: str = "rn") -> DataFrame:
    """Position of each row within its group, from 1, without one task per group.

    Rows get global positions in (keys, order) from a range-partitioned sort,
    which splits a group holding a large share of the rows over many tasks;
    a row's position in its group is its global position minus that of the
    group's first row. The per-group first positions are one row per group,
    combined map-side before they are joined back.
    """
    ordered = with_global_position(df, [*[F.col(k).asc() for k in keys], *order], name)
    return count_from_first(ordered, ordered.groupBy(*keys).agg(F.min(name).alias(name)), keys, [name])


def count_from_first(df: DataFrame, first: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn positions over all groups into those within each group, given each group's ``first`` ones."""
    first = first.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(n).alias(f"_{n}") for n in names])
    joined = df.join(first, [df[k].eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return joined.select(*[(F.col(c) - F.col(f"_{c}") + 1).cast("int").alias(c) if c in names else df[c] for c in df.columns])
