"""Language-model scoring by prediction by partial matching over bytes.

Byte contexts, counted over all training texts, predict each byte from the
longest known context. A byte that was not seen there costs an escape and is
looked up one context shorter, where the symbols already ruled out are
excluded. The code lengths of a text add up to its log probability.

All counts come from one distributed aggregation and stay in tables, whatever
their size. Each task holds the log probabilities of the most frequent grams
(a context and its symbol); all others are worked out once per distinct gram by
joins with the full tables. Word counts, for the unigram baseline beside the
model, are gathered in the same pass and looked up in the same way, so nothing
that is common in the training texts makes a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.byte_text import (LOWER, NOT_SPACE, add_text_columns, blocks, span_hashes, text_bytes,
                                   token_spans)
from kestrel.llm.quality import id_fold
from kestrel.session import read_table, saved

#: Bytes in a full context and its symbol.
ORDER = 6
#: Grams looked up in each task, at most; all others are joined.
COMMON_GRAMS = 1_500_000
#: Words looked up in each task, at most; all others are joined.
COMMON_WORDS = 500_000
#: Taken off every count and given to the escape.
DISCOUNT = 0.25
#: Distinct keys that a task holds before it passes its counts on.
_HELD_KEYS = 1 << 19
#: Text bytes handled at once; each takes some hundred bytes of memory on the way.
_BLOCK = 1 << 19
#: Marks the end of a text, and fills the context before its start; never part of UTF-8.
_END = 255
_SYMBOLS = 256
_WORD, _GRAM = 0, 1
#: Hash of the end of a text, counted as a word.
_END_WORD = np.uint64(1)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of each text and its end, joined, and the offset where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = token_spans(data, offsets, NOT_SPACE)
    return np.insert(span_hashes(data, starts, ends), first[1:], _END_WORD), first + np.arange(len(first))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The context and symbol of every byte of each text and of its end, packed into one number."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    padded = np.full(len(data) + n * ORDER, _END, np.uint64)
    shift = np.repeat(np.arange(n) * ORDER + ORDER - 1, np.diff(offsets))
    padded[np.arange(len(data)) + shift] = LOWER[data]
    packed = padded.copy()
    for back in range(1, ORDER):
        packed[ORDER - 1:] |= padded[ORDER - 1 - back:len(padded) - back] << np.uint64(8 * back)
    counts = np.diff(offsets) + 1
    first = np.append(0, np.cumsum(counts))
    skip = np.repeat((np.arange(n) + 1) * (ORDER - 1), counts)
    return packed[np.arange(first[-1]) + skip], first


def count_training(texts: DataFrame) -> DataFrame:
    """Counts of all words and byte grams of the column ``text``: ``kind``, ``key``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {kind: (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for kind in (_WORD, _GRAM)}

        def flush(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = held[kind]
            held[kind] = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            for at in range(0, len(keys), 1 << 16):
                some = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[some]), kind, np.int32)),
                                                  pa.array(keys[some].view(np.int64)), pa.array(counts[some])], ["kind", "key", "n"])

        for batch in batches:
            for part in blocks(batch, _BLOCK):
                text = part.column(0).fill_null("")
                for kind, found in ((_WORD, _words(text)[0]), (_GRAM, _grams(text)[0])):
                    keys, counts = np.unique(found, return_counts=True)
                    keys, counts = np.append(held[kind][0], keys), np.append(held[kind][1], counts)
                    order = np.argsort(keys, kind="stable")
                    keys, counts = keys[order], counts[order]
                    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                    held[kind] = (keys[first], np.add.reduceat(counts, first))
                    if len(first) > _HELD_KEYS:
                        yield from flush(kind)
        for kind in held:
            yield from flush(kind)

    return texts.select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _last(key: Column, size: int) -> Column:
    """The last bytes of a packed gram."""
    return key.bitwiseAND((1 << 8 * size) - 1)


class ContextTables:
    """Counts of all grams of every length, and what an escape from each context costs.

    ``grams`` are the packed grams of full length (``key``) and their counts
    (``n``). Without any gram, all symbols are alike.
    """

    def __init__(self, grams: DataFrame):
        self.nodes: dict[int, DataFrame] = {}
        self.contexts: dict[int, DataFrame] = {}
        context = Window.partitionBy(F.shiftright("key", 8))
        for size in range(ORDER, 0, -1):
            if size < ORDER:
                grams = self.nodes[size + 1].groupBy(_last(F.col("key"), size).alias("key")).agg(F.sum("n").alias("n"))
            self.nodes[size] = saved(grams.select(
                "key", "n", F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("kinds")), "grams")
        for size in range(ORDER, 1, -1):
            shorter = self.nodes[size - 1].select(
                F.col("key").alias("suffix"), F.col("n").alias("n_suffix"), F.col("total").alias("all"), F.col("kinds").alias("all_kinds"))
            # What is left one context shorter, once this context's symbols are excluded.
            left = (self.nodes[size].withColumn("suffix", _last(F.col("key"), size - 1)).join(shorter, "suffix")
                    .groupBy(F.shiftright("key", 8).alias("context"))
                    .agg(F.first("total").alias("total"), F.first("kinds").alias("kinds"),
                         (F.first("all") - F.sum("n_suffix")).alias("left"), (F.first("all_kinds") - F.first("kinds")).alias("kinds_left")))
            some = F.col("kinds_left") > 0
            self.contexts[size] = saved(left.select(
                "context", F.log10("total").alias("of"), F.log10(DISCOUNT * F.col("kinds") / F.col("total")).alias("first_escape"),
                F.when(some, F.log10("left")).otherwise(0.0).alias("next_of"),
                F.when(some, F.log10(DISCOUNT * F.col("kinds_left") / F.col("left"))).otherwise(0.0).alias("next_escape")), "contexts")
        whole = self.nodes[1].agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
        self.unseen = -float(np.log10(max(_SYMBOLS - whole.kinds, 1)))
        self.contexts[1] = grams.sparkSession.createDataFrame(
            [(0, float(np.log10(whole.n)), float(np.log10(DISCOUNT * whole.kinds / whole.n)), 0.0, 0.0)] if whole.n else [],
            self.contexts[2].schema)

    def known(self) -> DataFrame:
        """Log10 probability (``log``) of the symbol of every gram of full length, with its count."""
        return self.nodes[ORDER].select("key", "n", (F.log10(F.col("n") - DISCOUNT) - F.log10("total")).alias("log"))

    def score(self, asked: DataFrame) -> DataFrame:
        """Log10 probability (``log``) of the symbol after its context for distinct packed grams (``key``)."""
        found = saved(asked.join(self.known().drop("n"), "key", "left"), "asked")
        none = F.lit(None).cast("double")
        open_ = found.where("log IS NULL").select(
            "key", none.alias("log"), F.lit(0.0).alias("cost"), none.alias("below"), none.alias("escape"))
        for size in range(ORDER, 0, -1):
            nodes = self.nodes[size].select(F.col("key").alias("node"), "n")
            contexts = self.contexts[size]
            if size <= 2:  # 65,536 at most, and a few of them are in most grams
                nodes, contexts = F.broadcast(nodes), F.broadcast(contexts)
            exists = F.col("of").isNotNull()
            open_ = open_.withColumn("context", _last(F.shiftright("key", 8), size - 1)).join(contexts, "context", "left")
            if size < ORDER:
                open_ = open_.withColumn("node", _last(F.col("key"), size)).join(nodes, "node", "left")
            else:
                open_ = open_.withColumn("n", F.lit(None).cast("long"))
            open_ = open_.select(
                "key", F.coalesce("log", F.col("cost") + F.log10(F.col("n") - DISCOUNT) - F.coalesce("below", "of")).alias("log"),
                (F.col("cost") + F.when(exists, F.coalesce("escape", "first_escape")).otherwise(0.0)).alias("cost"),
                F.when(exists, F.col("next_of")).otherwise(F.col("below")).alias("below"),
                F.when(exists, F.col("next_escape")).otherwise(F.col("escape")).alias("escape"))
        return found.where("log IS NOT NULL").union(
            open_.select("key", F.coalesce("log", F.col("cost") + self.unseen).alias("log")))


class _HashTable:
    """Open addressing over 64-bit keys other than 0, with vectorised lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(4, (len(keys) * 5 // 4).bit_length()))
        size = 1 << (64 - int(self.bits))
        self.keys, self.values = np.zeros(size, np.uint64), np.zeros(size, np.float32)
        at, left = self._home(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] == 0]
            self.keys[at[free]] = keys[free]  # the last writer of a slot keeps it
            won = free[self.keys[at[free]] == keys[free]]
            self.values[at[won]] = values[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            at[left] = (at[left] + 1) & (size - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are present, and their values (of any size for the others)."""
        at = self._home(keys)
        there = self.keys[at]
        found = there == keys
        open_ = np.flatnonzero(~found & (there != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[at[open_]]
            found[open_] = there == keys[open_]
            open_ = open_[(there != keys[open_]) & (there != 0)]
        return found, self.values[at]


def _most_frequent(counts: DataFrame, limit: int, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and values of all rows from the lowest power of two on that leaves at most ``limit`` rows."""
    level = F.floor(F.log2("n")).cast("int")
    least, rows = 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        rows += row["count"]
        if rows > limit:
            least = row.level + 1
            break
    found = counts.where(level >= least).select("key", F.col(value).alias("value")).toArrow()
    keys, values = found["key"].to_numpy().view(np.uint64), found["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _others(keys: np.ndarray, known: np.ndarray, first: np.ndarray) -> pa.Array:
    """The keys of each text that are not known."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~known))[first].astype(np.int32)),
                                    pa.array(keys[~known].view(np.int64)))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``documents`` by a model of the texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (a smoothed unigram model over
    words) and ``score`` (the byte model), both as log10 probabilities, and
    drops the text. Null texts count as empty ones, which have only an end.
    """
    spark = documents.sparkSession
    counts = saved(count_training(training), "counts")
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    grams = counts.where(F.col("kind") == _GRAM).select("key", "n")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    common, times = _most_frequent(words, COMMON_WORDS)
    tables = ContextTables(grams)
    keys, values = _most_frequent(tables.known(), COMMON_GRAMS, "log")
    model = spark.sparkContext.broadcast((_HashTable(keys + np.uint64(1), values), common, np.log10(times + 0.1)))

    def score(texts: pa.Array) -> list:
        table, common, logs = model.value
        found, first = _words(texts)
        at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
        known = common[at] == found if len(common) else np.zeros(len(found), bool)
        sums = np.add.reduceat(np.where(known, logs[at], 0.0) if len(common) else np.zeros(len(found)), first[:-1])
        symbols, start = _grams(texts)
        held, values = table.find(symbols + np.uint64(1))
        return [np.diff(first), np.add.reduceat(known.astype(np.int64), first[:-1]), sums,
                np.add.reduceat(np.where(held, values, 0.0).astype(np.float64), start[:-1]),
                _others(found, known, first), _others(symbols, held, start)]

    scored = saved(add_text_columns(
        documents.withColumn("__row", F.monotonically_increasing_id()), "text",
        "n_tokens long, n_known long, base_score double, score double, __words array<long>, __grams array<long>", score,
        drop_text=True, block_bytes=_BLOCK), "scores")
    rare = (scored.select("__row", F.explode("__words").alias("key")).join(words, "key", "left").groupBy("__row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("__sum"), F.count("n").alias("__known")))
    asked = scored.select("__row", F.explode("__grams").alias("key"))
    others = asked.join(tables.score(asked.select("key").distinct()), "key").groupBy("__row").agg(F.sum("log").alias("__log"))
    norm = float(np.log10(totals.tokens + 0.1 * (totals.distinct + 1)))
    return (scored.drop("__words", "__grams").join(rare, "__row", "left").join(others, "__row", "left")
            .withColumn("n_known", F.col("n_known") + F.coalesce("__known", F.lit(0)))
            .withColumn("train_tokens", F.lit(totals.tokens).cast("long"))
            .withColumn("base_score", F.col("base_score") + F.coalesce("__sum", F.lit(0.0)) - F.col("n_tokens") * norm)
            .withColumn("score", F.col("score") + F.coalesce("__log", F.lit(0.0)))
            .drop("__row", "__sum", "__known", "__log"))


def text_probability_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learned outside the held-out tenth."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", (id_fold("doc_id", 10) == 0).alias("held_out"), "text")
    scored = score_texts(documents, documents.where("NOT held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
