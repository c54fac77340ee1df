"""Toxicity: boosted trees over a few dense features of a text, with calibrated scores.

The lexicon is learned from labelled texts: words and word beginnings that
occur in many toxic texts and hardly any other. Beginnings catch inflected
forms that no training text holds. Features are the density of lexicon words,
the evidence behind the clearest of them, how many stand near a second-person pronoun, how many are written with digits
or signs for letters, and the rates of capitals, exclamation and other signs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.boosting import CalibratedTrees, fit_trees
from kestrel.llm.byte_text import LOWER, add_text_columns, mix, span_hashes, text_bytes, token_spans
from kestrel.llm.quality import id_fold, training_labels
from kestrel.session import read_table

#: Labelled documents learned from at most.
MAX_TRAINING_ROWS = 20_000
#: A lexicon entry occurs in at least so many toxic texts ...
MIN_TOXIC = 5
#: ... and is so many times likelier in a toxic text than in another.
MIN_RATIO = 20.0
#: Bytes of the word beginnings looked at; 0 is the whole word.
STEMS = (0, 4, 5, 6, 8)
#: Words between a lexicon word and a pronoun that still count as near.
NEAR = 5
#: A document counts as toxic from this score on.
TOXIC = 0.5

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes")

FEATURES = [f"__{name}" for name in ("density", "hits", "clearest", "near_you", "disguised_hits", "disguised",
                                     "capitals", "exclaims", "signs")]

# Characters often written for letters.
_PLAIN = LOWER.copy()
for _written, _meant in zip(b"0134578@$", b"oieastbas"):
    _PLAIN[_written] = _meant
_IN_WORD = np.zeros(256, np.uint8)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = 1
_IN_WORD[list(b"@$*")] = 1
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values, dtype=np.int64))


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each stem length, the hash of every word's beginning; 0 where the word is not longer."""
    found = []
    for size in STEMS:
        stops = np.minimum(starts + size, ends) if size else ends
        hashes = mix(span_hashes(data, starts, stops) + np.uint64(size))
        found.append(np.where(ends > starts + size, hashes, np.uint64(0)))
    return found


def learn_lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings typical for toxic texts (``text``, ``label``): sorted hashes, and log odds."""
    def stems(texts: pa.Array) -> list:
        data, offsets = text_bytes(texts)
        starts, ends, first = token_spans(data, offsets, _IN_WORD)
        hashes = _stems(_PLAIN[data], starts, ends)
        lists = [np.unique(np.concatenate([h[s:e] for h in hashes])) for s, e in zip(first[:-1], first[1:])]
        return [pa.array([x[x != 0].view(np.int64) for x in lists], pa.list_(pa.int64()))]

    found = add_text_columns(texts, "text", "stems array<long>", stems, drop_text=True)
    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    odds = F.col("toxic") / (toxic + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (other + 1))
    typical = (found.select("label", F.explode("stems").alias("stem")).groupBy("stem")
               .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
               .where((F.col("toxic") >= MIN_TOXIC) & (odds >= MIN_RATIO))
               .select("stem", F.log(odds).alias("odds")).toArrow())
    stems, odds = typical["stem"].to_numpy().view(np.uint64), typical["odds"].to_numpy()
    order = np.argsort(stems)
    return stems[order], odds[order]


def _second_person() -> np.ndarray:
    data, offsets = text_bytes(pa.array(SECOND_PERSON))
    return np.sort(span_hashes(data, offsets[:-1], offsets[1:]))


def _evidence(lexicon: tuple[np.ndarray, np.ndarray], stems: list[np.ndarray]) -> np.ndarray:
    """The highest log odds among each word's lexicon entries; 0 for a word without one."""
    known, odds = lexicon
    best = np.zeros(len(stems[0]))
    for hashes in stems if len(known) else []:
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        best = np.maximum(best, np.where(known[at] == hashes, odds[at], 0.0))
    return best


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def add_features(documents: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], drop_text: bool = False) -> DataFrame:
    """Add the dense features of every text; null and empty texts have zeros."""
    pronouns = _second_person()

    def features(texts: pa.Array) -> list:
        data, offsets = text_bytes(texts)
        starts, ends, first = token_spans(data, offsets, _IN_WORD)
        letters = _prefix_sums(_LETTER[data])
        inner = letters[ends] - letters[starts]
        disguised = (inner > 0) & (inner < ends - starts)
        evidence = _evidence(lexicon, _stems(_PLAIN[data], starts, ends))
        hits = evidence > 0
        yous = _prefix_sums(_contains(pronouns, span_hashes(LOWER[data], starts, ends)))
        word = np.flatnonzero(hits)
        text = np.searchsorted(first, word, side="right") - 1
        clearest = np.zeros(len(texts))
        np.maximum.at(clearest, text, evidence[word])
        near = np.zeros(len(starts), bool)
        near[word] = yous[np.minimum(word + NEAR + 1, first[text + 1])] > yous[np.maximum(word - NEAR, first[text])]

        def per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(_prefix_sums(marks)[edges]).astype(float)

        words = np.diff(first).astype(float)
        each, size = 100 / np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
        found = per_text(hits, first)
        return [found * each, found, clearest, per_text(near, first), per_text(hits & disguised, first),
                per_text(disguised, first) * each, per_text((data >= 65) & (data <= 90), offsets) / size,
                per_text(data == 33, offsets) * each, per_text((data > 32) & (_IN_WORD[data] == 0), offsets) / size]

    return add_text_columns(documents, "text", ", ".join(f"{f} double" for f in FEATURES), features, drop_text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
                 ) -> tuple[tuple[np.ndarray, np.ndarray], CalibratedTrees]:
    """Lexicon and trees learned from labelled documents (``doc_id``, ``text``; ``doc_id``, ``label``).

    At most ``max_rows`` labels are used, chosen by a hash of their id; null
    labels and labels without a document are passed over.
    """
    chosen = (labels.where("label IS NOT NULL").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    # The lexicon and the trees come from different texts, or the trees would
    # trust entries that only fit the texts they came from.
    part = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(12))
    lexicon = learn_lexicon(texts.where(part >= 5))
    rows = add_features(texts.where(part < 5).withColumn("part", part), lexicon, drop_text=True)
    trees = fit_trees(rows, FEATURES)
    texts.unpersist()
    return lexicon, trees


def score_toxicity(documents: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], trees: CalibratedTrees, drop_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if toxic) to every document."""
    scored = trees.score(add_features(documents, lexicon, drop_text))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(documents, training_labels(read_table(spark, root, "labels"), "toxic"))
    rows = documents.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "text")
    return score_toxicity(rows, *model, drop_text=True)
