"""Benchmark decontamination: find test passages in training text and remove them.

Every run of ten consecutive words of a benchmark item is a window; an item of
fewer words is one window of its own length. A document's windows are first
tested in place against a filter of the benchmark's window hashes, which grows
with their number. The few that pass are joined with the benchmark's windows on their
words, which settles each hit exactly. Words are compared with A-Z in lower
case and without the signs between them.

Everything here is DataFrame functions; the text is read once and only
candidate windows and one small row per document are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import read_table

#: Words in a window.
WINDOW = 10
#: Slots of the filter for each benchmark window (one byte each), and the least and greatest number of them.
#: Beyond the greatest, more windows only let more candidates through.
SLOTS_PER_WINDOW = 16
FILTER_SLOTS = (1 << 17, 1 << 24)
#: Windows of a benchmark that are broadcast at most; a larger benchmark is joined by a shuffle.
MAX_BROADCAST = 500_000

_SIGNS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PIECE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: str) -> Column:
    """The normalised words of a text column; none for null."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _SIGNS), "")


def filter_slots(windows: int) -> int:
    """Size of the filter, a power of two."""
    return min(max(1 << (SLOTS_PER_WINDOW * windows - 1).bit_length(), FILTER_SLOTS[0]), FILTER_SLOTS[1])


def _slots(window: Column, slots: int) -> tuple[Column, Column]:
    """The two filter slots of a window, from the low and the high half of its hash."""
    return tuple(F.pmod(F.shiftright(F.xxhash64(window), shift), F.lit(slots)).cast("int") for shift in (0, 32))


def _filter(windows: DataFrame, slots: int) -> bytes:
    """One byte for each slot, 1 where a window falls on it. Tasks set bits, 32,768 in each row that they return."""
    slot = windows.select(F.explode(F.array(*(slot + 1 for slot in _slots(F.col("window"), slots)))).alias("slot"))  # bitmaps count from 1
    rows = slot.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    spread = [bytes(byte >> bit & 1 for bit in range(8)) for byte in range(256)]
    found = {row.bucket: b"".join(map(spread.__getitem__, row.bits)) for row in rows}
    return b"".join(found.get(bucket, bytes(32_768)) for bucket in range(1, slots // 32_768 + 1))


def _starts(array: str, length: int) -> Column:
    """Positions, from 1, where a window of ``length`` words begins."""
    last = F.size(array) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of a benchmark (``item_id``, ``text``) with the ids of their items.

    Null texts and texts without words give no window; a null id counts as an
    empty one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words("text").alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    windows = sized.select("item", "length", F.explode(
        F.transform(starts, lambda i: F.slice("words", i, F.col("length")))).alias("window"))
    return windows.groupBy("window", "length").agg(F.array_sort(F.collect_set("item")).alias("items"))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hits`` (sorted
    ``start``/``stop`` word positions of the windows found) and ``items`` (ids
    of the items they come from). Rows with the same id and text give one row;
    null and empty texts have no words and no hits.
    """
    # A test set is small and read several times: cut its lineage once.
    windows = benchmark_windows(benchmark).persist()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    total = windows.count()
    size = filter_slots(max(total, 1))
    known, yes = F.lit(_filter(windows, size)), F.lit(b"\x01")

    def candidates(length: int) -> Column:
        passed = _starts("words", length)
        for half in (0, 1):  # few positions are left for the second look
            passed = F.filter(passed, lambda i: F.substring(
                known, _slots(F.slice("words", i, length), size)[half] + 1, F.lit(1)) == yes)
        return F.transform(passed, lambda i: F.struct(
            i.alias("start"), (i + length - 1).alias("stop"), F.slice("words", i, length).alias("window")))

    tokens = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("words"))
    kept = F.concat(*map(candidates, lengths)) if lengths else F.lit(None).cast(
        "array<struct<start:int,stop:int,window:array<string>>>")
    found = tokens.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                          F.explode_outer(kept).alias("c"))
    few = total <= MAX_BROADCAST
    known_windows = windows.select("window", "items")
    joined = found.select("doc_id", "text_hash", "n_words", "c.*").join(
        F.broadcast(known_windows) if few else known_windows, "window", "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("start", "stop"))
    return joined.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def covered_words(hits: Column) -> Column:
    """Number of words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(hits, start, lambda a, h: F.struct(
        F.greatest(a.reach, h.stop).alias("reach"),
        (a.total + F.greatest(F.lit(0), h.stop - F.greatest(a.reach, h.start - 1))).alias("total")), lambda a: a.total)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove every document that holds a benchmark passage; all other rows stay as they are."""
    hit = find_passages(documents, benchmark).where(F.size("hits") > 0).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    return documents.join(hit, F.col("doc_id").eqNullSafe(F.col("__id"))
                          & (F.xxhash64("text") == F.col("__hash")), "left_anti")


def cut_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove benchmark passages from ``text``, each with the signs up to the next word; clean texts stay as they are."""
    hit = find_passages(documents, benchmark).where(F.size("hits") > 0).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("hits").alias("__hits"))
    marked = documents.join(hit, F.col("doc_id").eqNullSafe(F.col("__id"))
                            & (F.xxhash64("text") == F.col("__hash")), "left")
    pieces = F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0))
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    left = F.filter(pieces, lambda _, i: ~F.exists("__hits", lambda h: (h.start <= i + 1) & (i < h.stop)))
    text = F.when(F.col("__hits").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(left, "")))
    return marked.withColumn("text", text).select(*documents.columns)


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items these come from."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", covered_words(F.col("hits")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
