"""Quality classifier: logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates on a bounded
sample of labelled documents and applied to every whole text as a sparse dot
product. A document's features are the shares that each hashed unigram and
bigram has among all its n-grams. Tokens are runs of letters and digits, or of
one sign; a token that repeats its predecessor, or the one before that, counts
as a back-reference, so that repetitive text looks alike whatever it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_text import add_text_columns, mix, span_hashes, text_bytes, token_spans
from kestrel.session import read_table

#: Hashed features.
BUCKETS = 1 << 18
#: Labelled documents learned from at most.
MAX_TRAINING_ROWS = 8_000
#: A document is accepted from this score on.
ACCEPT = 0.3

_SCALE = np.float32(8.0)
# N-grams added to a text's count, so that the shares of a few words stay small.
_PRIOR = 8

# Spaces 0, letters, digits and bytes of other scripts 1, each other sign its own class.
_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[:33] = 0
_CLASSES[48:58] = _CLASSES[65:91] = _CLASSES[97:123] = _CLASSES[128:] = 1


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all unigrams and bigrams, and the offset where each text's begin."""
    data, offsets = text_bytes(texts)
    starts, ends, first = token_spans(data, offsets, _CLASSES)
    tokens = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    plain = tokens.copy()
    for back in (2, 1):
        same = (plain[back:] == plain[:-back]) & (text[back:] == text[:-back])
        tokens[back:][same] = back
    grams = np.empty(2 * len(tokens), np.uint64)
    grams[::2] = mix(tokens)
    before = np.zeros(len(tokens), np.uint64)
    before[1:] = tokens[:-1]
    before[first[:-1][np.diff(first) > 0]] = 3
    grams[1::2] = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return (grams & np.uint64(BUCKETS - 1)).astype(np.int32), 2 * first


def bucket_counts(buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct buckets in order, how often it has them, and the offset where each text's begin."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys, counts = np.unique(text * BUCKETS + buckets, return_counts=True)
    return (keys % BUCKETS).astype(np.int32), counts.astype(np.int32), np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)


def train(grams: pa.ListArray, counts: pa.ListArray, labels: np.ndarray, passes: int = 4, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights (the last one is the bias) after per-coordinate leader updates.

    ``grams`` and ``counts`` hold each document's distinct n-gram buckets and how
    often it has them. The weight of a coordinate follows in closed form from its
    gradient sum ``z`` and the sum of its squared gradients ``n``.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    # All examples lie in two flat arrays, which the driver gets back as a whole.
    size = len(grams.flatten()) + len(grams)
    buckets, shares, edges = np.empty(size, np.int32), np.empty(size, np.float32), [0]
    for row, times in zip(grams, counts):
        at, times = row.values.to_numpy(), times.values.to_numpy()
        start, stop = edges[-1], edges[-1] + len(at)
        buckets[start:stop], buckets[stop] = at, BUCKETS
        shares[start:stop], shares[stop] = times * (float(_SCALE) / (times.sum() + _PRIOR)), 1.0
        edges.append(stop + 1)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            at, x = buckets[edges[i]:edges[i + 1]], shares[edges[i]:edges[i + 1]]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(BUCKETS + 1)).astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Learn from labelled documents (``doc_id``, ``text``; ``doc_id``, ``label``).

    At most ``max_rows`` labels are used, chosen by a hash of their id; null
    labels and labels without a document are passed over. Without any label,
    all weights are 0 and every score is 0.5.
    """
    chosen = (labels.where("label IS NOT NULL").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def grams(texts: pa.Array) -> list:
        buckets, counts, offsets = bucket_counts(*ngram_buckets(texts))
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(a)) for a in (buckets, counts)]

    found = add_text_columns(texts, "text", "grams array<int>, counts array<int>", grams, drop_text=True).toArrow().sort_by("doc_id")
    weights = train(found["grams"].combine_chunks(), found["counts"].combine_chunks(), found["label"].to_numpy())
    del found
    pa.default_memory_pool().release_unused()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray, drop_text: bool = False, prefix: str = "") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if accepted) to every document.

    Null and empty texts get the score of the bias alone. ``prefix`` goes before the
    new names, for documents with such columns of their own.
    """
    def score(texts: pa.Array) -> list:
        buckets, offsets = ngram_buckets(texts)
        sums = np.zeros(len(buckets) + 1)
        np.cumsum(weights[buckets], out=sums[1:])
        counts = np.diff(offsets)
        linear = _SCALE * (sums[offsets[1:]] - sums[offsets[:-1]]) / (counts + _PRIOR) + weights[-1]
        probability = 1 / (1 + np.exp(-np.clip(linear, -35, 35)))
        return [probability, (probability >= ACCEPT).astype(np.int32)]

    return add_text_columns(documents, "text", f"{prefix}score double, {prefix}predicted int", score, drop_text)


def id_fold(column: str, folds: int) -> Column:
    """Fold of a row by the checksum of its id as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """Labels outside the held-out fold, the first of five."""
    return labels.where(id_fold("doc_id", 5) != 0).select("doc_id", F.col(label).alias("label"))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, root, "documents")
    weights = fit_quality(documents, training_labels(read_table(spark, root, "labels"), "quality"))
    rows = documents.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "text")
    return score_quality(rows, weights, drop_text=True)
