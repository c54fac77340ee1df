"""Personal data: fixed patterns, and boosted trees that judge further candidates.

E-mail addresses, IP addresses, card and phone numbers are found by patterns
and checks. Two generators with high recall propose more spans: anything like a
number in groups, and anything like an address. Boosted trees score these by
their format and the words around them. They learn from the candidates that the
patterns confirm, without seeing a leading plus, so a number of the same look in
the same company stands out even where a pattern misses it. What a pattern found
but its check rejected (check digits, ranges) stays rejected, whatever it looks
like. Scores are calibrated, and a threshold on them selects what is added.

Everything here is DataFrame functions and Spark's own learners. The patterns
run once over each text; from then on only the matches and a few characters
around them move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.boosting import CalibratedTrees, fit_trees
from kestrel.session import read_table, saved

#: Kinds of spans in the order in which they are listed; the last two are the generators'.
KINDS = ("email", "ip", "card", "phone", "address", "number")
#: A candidate is added from this calibrated score on.
ADD = 0.9
#: Candidates learned from, about.
MAX_TRAINING_ROWS = 20_000
#: Characters kept on either side of a match.
CONTEXT = 24

# Possessive quantifiers and the looks behind keep the search linear in long
# runs of such characters; the matches are those of the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    [0-9]+(\.[0-9]+){3}
#   [0-9]([ -]?[0-9])+ with 13 digits or more            \+[0-9][ ().0-9-]+[0-9]
_PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[ -]?[0-9]){12,}+",
    r"\+[0-9][ ().0-9-]+[0-9]",
    r"(?<![^\s@])[^\s@]{1,64}@[^\s@.]{1,64}\.[^\s@]{1,64}",
    r"(?<![0-9(])[0-9(][0-9 ().:-]{5,40}[0-9]",
)
_HINTS = r"(?i)(phone|tel|call|fax|mobile|mail|contact|write|reach|card|visa|account|iban|ssn|address|host|server)"
FEATURES = ["is_address", "size", "digits", "letters", "groups", "brackets", "dots", "dashes", "spaces",
            "hinted", "after_letter", "before_letter"]

# Set around matches; a text's own such characters are replaced first.
_EDGE, _OTHER = "\x01", "\x02"


def _matches(text: Column, kind: int) -> Column:
    """The text cut at the edges of all matches, each part with its size and ends; empty without a match."""
    parts = F.split(F.regexp_replace(text, _PATTERNS[kind], f"{_EDGE}$0{_EDGE}"), _EDGE)
    cut = F.transform(parts, lambda part, i: F.struct(
        F.lit(kind).alias("kind"), F.length(part).alias("size"), F.when(i % 2 == 1, part).alias("match"),
        F.right(part, F.lit(CONTEXT)).alias("tail"), F.left(part, F.lit(CONTEXT)).alias("head")))
    return F.filter(cut, lambda _: F.size(parts) > 1)


def _count(text: str, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]", ""))


def _luhn(match: str) -> Column:
    """Whether the digits of a match pass the check of card numbers."""
    digits = F.reverse(F.regexp_replace(match, "[^0-9]", ""))
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: (
        F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _passes() -> Column:
    """Whether a match of the four patterns passes its check; null for the generators."""
    digits = _count("match", "0-9")
    small = F.forall(F.split("match", r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    return (F.when(F.col("kind") == 0, True).when(F.col("kind") == 1, small)
            .when(F.col("kind") == 2, digits.between(13, 19) & _luhn("match"))
            .when(F.col("kind") == 3, digits.between(9, 15)))


def propose_spans(documents: DataFrame) -> DataFrame:
    """All matches and candidates of every document (``doc_id``, ``text``).

    One row per span, with its ``row`` (a number for the document's row),
    ``kind``, ``start``, ``stop`` (code points, exclusive), ``passes`` and the
    trees' features, and one row with a null kind for a document without any.
    """
    text = F.translate(F.coalesce("text", F.lit("")), _EDGE, _OTHER)
    parts = saved(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text")).select(
        "doc_id", "row", F.posexplode_outer(F.concat(*(_matches(F.col("text"), k) for k in range(len(KINDS)))))
        .alias("at", "part")).select("doc_id", "row", "at", "part.*"), "parts")
    order = Window.partitionBy("row", "kind").orderBy("at")
    placed = parts.withColumns({
        "stop": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
        "before": F.lag("tail").over(order), "after": F.lead("head").over(order)}).where("kind IS NULL OR match IS NOT NULL")
    return placed.select(
        "doc_id", "row", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop", _passes().alias("passes"),
        *(value.cast("double").alias(name) for name, value in zip(FEATURES, (
            F.col("kind") == 4, F.col("size"), _count("match", "0-9"), _count("match", "A-Za-z"),
            F.size(F.split("match", "[^A-Za-z0-9]+")), _count("match", "()"), _count("match", "."), _count("match", "-"),
            _count("match", " "), F.col("before").rlike(_HINTS), F.col("before").rlike("[A-Za-z0-9]$"),
            F.col("after").rlike("^[A-Za-z0-9]")))))


def mark_confirmed(spans: DataFrame) -> DataFrame:
    """Add ``confirmed``: whether a candidate overlaps a match that passes its check.

    Matches that fail it, and candidates that overlap only these, lose their
    ``kind``: their rows stay for the document's sake, but are spans no more.
    """
    up = Window.partitionBy("row").orderBy("start", F.col("passes").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy("row").orderBy(F.desc("start"), F.col("passes").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)

    def overlaps(match: Column) -> Column:
        reach, after = F.max(F.when(match, F.col("stop"))).over(up), F.min(F.when(match, F.col("start"))).over(down)
        return F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("stop"), F.lit(False))

    marked = spans.withColumns({"confirmed": overlaps(F.col("passes")), "rejected": overlaps(~F.col("passes"))})
    out = F.when(F.col("passes").isNull(), F.col("rejected") & ~F.col("confirmed")).otherwise(~F.col("passes"))
    return marked.withColumn("kind", F.when(~out, F.col("kind"))).drop("rejected")


def fit_candidates(spans: DataFrame) -> CalibratedTrees:
    """Learn which candidates the patterns confirm, from a share of them chosen by a hash of their place."""
    candidates = spans.where("kind >= 4")
    share = min(1.0, MAX_TRAINING_ROWS / max(candidates.count(), 1))
    place = F.xxhash64("doc_id", "start", "stop")
    chosen = candidates.where(F.pmod(place, F.lit(1_000_000)) < share * 1_000_000)
    return fit_trees(chosen.select(*FEATURES, F.col("confirmed").cast("int").alias("label"),
                                   F.pmod(F.shiftright(place, 32), F.lit(5)).alias("part")), FEATURES)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document (``doc_id``, ``text``), one row for each input row.

    Returns ``doc_id``, the number of spans of each pattern, ``base_sha256`` (a
    digest of the patterns' spans) and ``spans``: ``kind:start:end`` in code
    points, end exclusive, by kind and start. Null and empty texts hold none.
    """
    spans = saved(mark_confirmed(propose_spans(documents)), "spans")
    trees = fit_candidates(spans)
    if trees.trees is None:  # all candidates confirmed, or none: nothing to tell apart
        scored = spans.withColumn("score", F.lit(0.0))
    else:
        judged = trees.score(spans.where("kind >= 4 AND NOT confirmed"))
        scored = spans.where("kind IS NULL OR kind < 4 OR confirmed").drop(*FEATURES).withColumn(
            "score", F.lit(0.0)).unionByName(judged)
    kept = F.when(F.col("passes") | (F.col("score") >= ADD), F.struct("kind", "start", "stop"))
    found = scored.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(kept)).alias("found"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.stop)), ",")

    base = F.filter("found", lambda s: s.kind < 4)
    return found.select(
        "doc_id", *(F.size(F.filter("found", lambda s: s.kind == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
