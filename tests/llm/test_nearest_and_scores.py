"""Nearest neighbours against brute force, and text probabilities against direct counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kestrel.llm import compression, nearest
from tests.llm.rows import documents, odd_texts, prose


def _search(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()


def test_recall_without_clusters_and_with_uneven_lengths(spark, monkeypatch):
    opened = []
    count = nearest.lists_to_open
    monkeypatch.setattr(nearest, "lists_to_open", lambda *args: opened.append(count(*args)) or opened[-1])
    random = np.random.default_rng(3)
    plain = random.standard_normal((4000, 64))
    clustered = random.standard_normal((60, 64))[random.integers(0, 60, 4000)] + plain * 0.1
    for vectors in (plain, plain * random.lognormal(0, 1, (4000, 1)), clustered):
        found = {}
        for row in _search(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors.astype(np.float32))]):
            found.setdefault(row.query_id, set()).add(row.vec_id)
        exact, hits = vectors.astype(np.float32).astype(float), 0
        for query, near in found.items():
            scores = exact @ exact[query]
            scores[query] = -np.inf
            hits += len(near & set(np.argsort(-scores)[:20].tolist()))
        assert len(found) == 200 and hits >= 0.93 * 20 * 200
    assert opened[2] < opened[0] / 4  # clusters need far fewer lists


def test_recall_order_and_scores(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((2000, 24)) * random.uniform(0.5, 2, (2000, 1))).astype(np.float32)
    vectors[100:160] = vectors[100]  # equal vectors, queries among them
    found = {}
    for row in sorted(_search(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)]), key=lambda r: r.rank):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    exact, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 2000, 20))
    for query, near in found.items():
        scores = exact @ exact[query]
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and query not in dict(near)
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != query][:20]
        hits += len(set(best) & set(dict(near)))
    assert hits >= 0.9 * 20 * len(found)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, None, 1), (3, [0.0, 0.0], 1), (4, [float("nan"), 1.0], 1),
            (5, [None, 1.0], 1), (6, [float("inf"), 1.0], 1), (7, [2.0, 0.0], None), (None, [3.0, 0.0], 1), (8, [1.0], 1), (20, None, 1)]
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(_search(spark, rows), key=lambda r: r.rank)] == [
        (0, 1, 7, 2.0), (0, 2, 1, 1.0)]
    assert _search(spark, []) == []


def test_symbol_probabilities_sum_to_one(spark):
    grams, _ = compression._grams(pa.array([prose(i, 200) for i in range(20)]))
    keys, counts = np.unique(grams, return_counts=True)
    tables = compression.ContextTables(spark.createDataFrame(list(zip(keys.tolist(), counts.tolist())), "key long, n long"))
    contexts = sorted({int(c) for c in [*(grams[::900] >> np.uint64(8)), 12345678, 0]})
    asked = spark.createDataFrame([((c << 8) | s,) for c in contexts for s in range(256)], "key long")
    sums = Counter()
    for row in tables.score(asked).collect():
        sums[row.key >> 8] += 10 ** row.log
    assert sorted(sums) == contexts and all(abs(total - 1) < 1e-4 for total in sums.values())


def _matching(training, text):
    """Log probability of a text by direct counts of what follows every context."""
    order, after = compression.ORDER, {}
    ended = [b"\xff" * (order - 1) + t.lower().encode() + b"\xff" for t in (*training, text)]
    for t in ended[:-1]:
        for i in range(order - 1, len(t)):
            for size in range(order):
                after.setdefault(t[i - size:i], Counter())[t[i]] += 1
    total = 0.0
    for i in range(order - 1, len(ended[-1])):
        ruled_out = set()
        for size in range(order - 1, -1, -1):
            left = {s: n for s, n in after.get(ended[-1][i - size:i], {}).items() if s not in ruled_out}
            if ended[-1][i] in left:
                total += math.log10((left[ended[-1][i]] - compression.DISCOUNT) / sum(left.values()))
                break
            if left:
                total += math.log10(compression.DISCOUNT * len(left) / sum(left.values()))
                ruled_out |= set(left)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


def test_rare_contexts_count_like_common_ones(spark, monkeypatch):
    monkeypatch.setattr(compression, "COMMON_GRAMS", 50)  # the other grams go through the join
    training = {i: _coined(i, 60)[0] for i in range(20)}
    fresh = {0: training[0], 100: _coined(900, 60)[0], 101: "Kalo é zzz", 102: ""}
    for row in compression.score_texts(documents(spark, fresh), documents(spark, training)).collect():
        assert abs(row.score - _matching(training.values(), fresh[row.doc_id])) < 1e-3


def _coined(seed, n):
    """Words made up from two to five of eight syllables, and the log probability of drawing them."""
    random = np.random.default_rng(seed)
    words = [random.choice(["ka", "lo", "mi", "ner", "sto", "vu", "pra", "zen"], random.integers(2, 6)) for _ in range(n)]
    return " ".join(map("".join, words)), -sum(math.log10(4) + len(w) * math.log10(8) for w in words)


def test_scores_match_direct_counts_and_come_near_the_entropy_of_new_words(spark, monkeypatch):
    monkeypatch.setattr(compression, "COMMON_WORDS", 20)  # the other words go through the join
    training = {i: _coined(i, 120)[0] for i in range(60)}
    fresh = odd_texts() + [(100 + i, _coined(900 + i, 120)[0]) for i in range(10)]
    rows = compression.score_texts(documents(spark, fresh), documents(spark, training)).collect()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    counts = Counter(t for text in training.values() for t in tokens(text))
    total = sum(counts.values())
    want = sorted((str(i), len(tokens(t)), sum(x in counts for x in tokens(t)), total,
                   round(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in tokens(t)), 4)) for i, t in fresh)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    held_out = [r for r in rows if (r.doc_id or 0) >= 100]
    assert 1.1 * sum(_coined(900 + i, 120)[1] for i in range(10)) < sum(r.score for r in held_out) < 0


def test_scores_without_training_text(spark):
    row = compression.score_texts(documents(spark, {1: "ab"}), documents(spark, [])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert abs(row.score - 3 * math.log10(1 / 256)) < 1e-9 and row.base_score == 0
