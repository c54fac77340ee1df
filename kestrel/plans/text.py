"""Text aggregation over document collections: tokens, counts, top lines and words, anagrams.

Tokens are maximal runs of non-whitespace characters (space, tab, newline,
carriage return, form feed, vertical tab); case, punctuation and Unicode are
kept exactly. Counting is a plain group-by, so Spark counts partially on
every task before the shuffle, just as a combiner would.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import split_tokens, whitespace_tokens
from kestrel.operators.relational import rank_top_k
from kestrel.session import get_session, new_work_dir, read_table, spread

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def tokenize(docs: DataFrame, col: str = "text", key: str = "doc_id", mode: str = "whitespace",
             keep_empty: bool = False) -> DataFrame:
    """One row per token with its 1-based position in the text."""
    out = docs.select(key, F.posexplode(split_tokens(F.col(col), mode)).alias("pos", "token"))
    if not keep_empty:
        out = out.where(F.col("token") != "")
    return out.select(key, (F.col("pos") + 1).alias("pos"), "token")


def word_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every whitespace token over all rows."""
    return (docs.select(F.explode(whitespace_tokens(F.col(col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def _top(counts: DataFrame, col: str, k: int) -> DataFrame:
    return rank_top_k(counts, [F.col("count").desc(), F.col(col).asc()], k)


def top_lines(docs: DataFrame, col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` most frequent lines (text split at each newline; empty lines count)."""
    lines = docs.select(F.explode(F.split(F.col(col), "\n", -1)).alias("line"))
    return _top(lines.groupBy("line").agg(F.count(F.lit(1)).alias("count")), "line", k)


def alphabetic_words(text) -> "F.Column":
    """Tokens made only of letters after lower-casing ASCII A-Z.

    The text is split at runs of characters that are not letters, digits or
    '_'; tokens holding a digit or '_' are dropped.
    """
    parts = F.split(F.translate(text, UPPER, LOWER), r"[^\p{L}\p{N}_]+", -1)
    return F.filter(parts, lambda t: t.rlike(r"^\p{L}+$"))


def top_words(docs: DataFrame, col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` most frequent alphabetic words."""
    words = docs.select(F.explode(alphabetic_words(F.col(col))).alias("word"))
    return _top(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), "word", k)


def anagram_key(word) -> "F.Column":
    """The word's characters (code points) sorted and joined."""
    return F.array_join(F.array_sort(F.regexp_extract_all(word, F.lit("(?s)."), 0)), "")


def anagram_groups(docs: DataFrame, col: str = "text", min_size: int = 2) -> DataFrame:
    """Groups of at least ``min_size`` distinct words that are anagrams of one another."""
    words = docs.select(F.explode(whitespace_tokens(F.col(col))).alias("word")).distinct()
    groups = (words.groupBy(anagram_key(F.col("word")).alias("key"))
              .agg(F.sort_array(F.collect_list("word")).alias("m"), F.count(F.lit(1)).alias("size")))
    return (groups.where(F.col("size") >= min_size)
            .select("key", F.array_join("m", ",").alias("members"), "size"))


def materialize_counts(docs: DataFrame, table: str) -> DataFrame:
    """Word counts written to ``table``, replacing whatever it held; returns the table."""
    word_count(docs).repartition("word").write.mode("overwrite").parquet(table)
    return docs.sparkSession.read.parquet(table)


# ---------------------------------------------------------------- table jobs

def _docs(spark, root):
    return spread(read_table(spark, root, "documents").select("doc_id", "text"))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace token counts over all documents."""
    return word_count(_docs(spark, root))


def materialize_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Word counts written into a freshly recreated table, read back."""
    return materialize_counts(_docs(spark, root), new_work_dir(spark, "word-counts"))


def tokenize_job(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence with its document and position."""
    return tokenize(_docs(spark, root))


def top_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent lines of all documents."""
    return top_lines(_docs(spark, root))


def top_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent alphabetic words."""
    return top_words(_docs(spark, root))


def anagram_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Anagram groups among the distinct tokens of all documents."""
    return anagram_groups(_docs(spark, root))


def main(argv: list[str] | None = None) -> None:
    """Count words: ``python -m kestrel.plans.text --input FILES --output DIR``.

    Reads every line of the text files and writes ``word<TAB>count`` lines,
    replacing the output folder.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = get_session("word-count")
    lines = spark.read.text(args.input).withColumnRenamed("value", "text")
    word_count(lines).write.mode("overwrite").option("sep", "\t").csv(args.output)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL

_TOKENS = r"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) AS token FROM documents)
"""

WORD_COUNT_SQL = _TOKENS + "SELECT token AS word, count(*) AS count FROM t GROUP BY token"

MATERIALIZE_COUNTS_SQL = WORD_COUNT_SQL

TOKENIZE_SQL = r"""
WITH a AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f\x0B]+') AS toks FROM documents)
SELECT doc_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM a"""

TOP_LINES_SQL = r"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
c AS (SELECT line, count(*) AS count FROM l GROUP BY line ORDER BY count DESC, line LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY count DESC, line) AS INTEGER) AS rank, line, count FROM c"""

TOP_WORDS_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
             'abcdefghijklmnopqrstuvwxyz'), '[^\p{L}\p{N}_]+')) AS word FROM documents),
c AS (SELECT word, count(*) AS count FROM w WHERE regexp_full_match(word, '\p{L}+') GROUP BY word
      ORDER BY count DESC, word LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c"""

ANAGRAM_GROUPS_SQL = _TOKENS + r""",
w AS (SELECT DISTINCT token AS word FROM t),
k AS (SELECT word, array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '') AS key FROM w)
SELECT key, string_agg(word, ',' ORDER BY word) AS members, count(*) AS size FROM k GROUP BY key HAVING count(*) >= 2"""
