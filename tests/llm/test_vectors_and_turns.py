"""Hard negatives, near-duplicate vectors and conversation repair against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import conversations, negatives, vector_duplicates

VECTORS = "vec_id long, embedding array<double>, label int, rank string, copies string, ints string"


def _table(spark, rows):
    return spark.createDataFrame([(*row, "x", None, "y") for row in rows], VECTORS)


def _odd_vectors(start: int) -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    return [(start, None, 1), (start + 1, [nan] * 12, 1), (start + 2, [None] * 12, 1), (start + 3, [inf] * 12, 1),
            (start + 4, [1.0], 1), (start + 5, [1.0] * 12, None), (start + 6, [], 1)]


def _hard_negatives(spark, rows):
    found = negatives.hard_negatives(_table(spark, rows), F.col("vec_id") % 10 == 0)
    return sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect())


def _all_negatives(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    ints, found = [[int(np.floor(256 * x)) for x in r[1]] for r in rows], []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = [sum(x * y for x, y in zip(ints[a], v)) for v in ints]
        order = [i for i in sorted(range(len(rows)), key=lambda i: (-scores[i], ids[i])) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(ids[a], ids[p], at + 1, ids[i], scores[p], scores[i]) for at, i in enumerate(near[:10])]
    return sorted(found)


def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PART_ROWS", 200)
    monkeypatch.setattr(negatives, "TURN_ROWS", 20)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 12))
    vectors = centres[rng.integers(0, 6, 600)] + rng.standard_normal((600, 12)) * 0.4
    vectors[50:90] = vectors[50]  # ties
    vectors[100:110] = 0
    vectors[200] *= 1e6
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 4, 600)))]
    assert _hard_negatives(spark, [*rows, *_odd_vectors(600), rows[10]]) == _all_negatives(rows)


def test_windows_far_from_an_anchor_stay_closed():
    rng = np.random.default_rng(5)
    centres = np.eye(8) * 1000
    ints = (centres[np.repeat(np.arange(8), 128)] + rng.integers(-20, 20, (1024, 8))).astype(np.int64)
    import pandas as pd
    unit = ints / np.sqrt((ints ** 2).sum(1))[:, None]
    windows = negatives.Windows(pd.DataFrame({"vec_id": np.arange(1024), "label": 0, "ints": list(ints),
                                              "angles": list(np.arccos(np.clip(unit, -1, 1)).astype(np.float32))}))
    low, high = windows.bounds(np.arccos(np.clip(unit[0], -1, 1)), np.sqrt((ints[0] ** 2).sum()))
    scores = windows.ints @ ints[0]
    for s, e, least, most in zip(windows.starts, windows.ends, low, high):
        assert least <= scores[s:e].min() and scores[s:e].max() <= most
    assert (high > 500_000).sum() == 2  # of 16 windows, those around the anchor's own centre


def test_hard_negatives_of_odd_tables(spark):
    assert _hard_negatives(spark, []) == []
    assert _hard_negatives(spark, _odd_vectors(0)) == []
    assert _hard_negatives(spark, [(10, [1.0, 0.0], 1), (1, [1.0, 0.0], 1)]) == []


def _vector_classes(spark, rows, **options):
    return sorted(tuple(r) for r in vector_duplicates.vector_classes(_table(spark, rows), **options).collect())


def _all_classes(rows, cosine):
    links, parent = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    units = np.array([r[1] for r in rows])
    units /= np.sqrt((units ** 2).sum(1))[:, None]
    for a, b in np.argwhere(units @ units.T >= cosine).tolist():
        if a != b and rows[a][2] == rows[b][2]:
            links[rows[a][0]] += 1
            one, two = root(rows[a][0]), root(rows[b][0])
            parent[max(one, two)] = min(one, two)
    return sorted((i, links[i], root(i), root(i) == i) for i in links)


def test_vector_classes_equal_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((60, 12))[rng.integers(0, 60, 900)] + rng.standard_normal((900, 12)) * 0.25
    vectors[100:160] = vectors[100]
    vectors[160] = vectors[100] * 3  # another length, the same direction
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.choice(3, 900, p=[0.8, 0.1, 0.1])))]
    odd = [*_odd_vectors(900), (910, [0.0] * 12, 1)]
    alone = [(row[0], 0, row[0], True) for row in odd]
    for block in (6_000, 50):  # in one task for each label, and with lists and queries cut into many
        monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block)
        assert _vector_classes(spark, [*rows, *odd]) == _all_classes(rows, 0.93) + alone


def test_the_length_of_a_vector_is_summed_once_for_all_its_components(spark):
    rows = [(7, 1, [3.0, 4.0], 1, 1), (5, 1, [3.0, 4.0], 1, 1), (6, 1, [0.0, 2.0], 2, 2)]
    found = vector_duplicates._unit_vectors(spark.createDataFrame(rows, "vec_id long, label long, embedding array<float>, d1 long, d2 long"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda x" in plan and "/ sqrt(aggregate(" not in plan.lower()
    assert sorted((r.rep, r.copies, r.unit) for r in found.collect()) == [(5, 2, [0.6, 0.8]), (6, 1, [0.0, 1.0])]


def test_vector_classes_of_odd_tables(spark):
    assert _vector_classes(spark, []) == []
    assert _vector_classes(spark, [(5, [0.0, 0.0], 1), (6, None, None)]) == [(5, 0, 5, True), (6, 0, 6, True)]
    assert _vector_classes(spark, [(5, [1.0, 0.0], 1), (6, [2.0, 0.1], 1), (7, [1.0, 0.0], 2)]) == [
        (5, 1, 5, True), (6, 1, 5, False), (7, 0, 7, True)]


def _cheapest(turns: str) -> tuple[int, str]:
    """Cheapest edits, by trying paths in order of cost and text."""
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    seen, paths = set(), [(0, "", 0, "")]
    while True:
        cost, edits, at, state = heapq.heappop(paths)
        if at == len(turns) and state in ("", "a"):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        roles = [role for role in "ua" if role in follows[state]]
        steps = [(5, "I", at, role) for role in roles]
        if at < len(turns):
            steps.append((2, "D", at + 1, state))
            if turns[at] != "x":
                more = 5 if turns[at].isupper() else 0
                steps += [(1 + more, "R", at + 1, role) for role in roles]
                if turns[at].lower() in follows[state]:
                    steps.append((more, "K", at + 1, turns[at].lower()))
        for price, edit, to, role in steps:
            heapq.heappush(paths, (cost + price, edits + edit, to, role))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(7)
    for size in [*range(12)] * 30 + [60, 100, 150]:  # the last ones take several segments
        turns = "".join(rng.choice("suauauaoxUA") for _ in range(size))
        assert conversations.cheapest_edits(turns) == _cheapest(turns), turns


def test_repair_of_conversations(spark):
    # These chats are made up for the test.
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "Why?"), (1, 6, "user", "Because."),
        (2, None, "assistant", None), (2, 3, None, "What."), (2, 4, "user", "No end"), (None, 1, "user", "Lost."),
        (4, 1, "system", "Be kind. "), (4, 2, "user", "Yes.\n"), (4, 3, "assistant", "語。!")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, audit string, fault int")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4)], "conv_id long")
    texts = {1: "user:Hello.\nassistant:Hi!\nuser:Why?\nassistant:Because.", 2: "", 3: "", 4: "system:Be kind. \nuser:Yes.\n\nassistant:語。!"}
    digests = {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}
    assert sorted(tuple(r) for r in conversations.conversation_report(turns, ids).collect()) == [
        (1, 2, 0, 1, 0, 2, 3, "KKDKR", digests[1]), (2, 0, 1, 0, 1, 2, 6, "DDD", digests[2]),
        (3, 0, 0, 0, 0, 0, 0, "", digests[3]), (4, 0, 0, 0, 0, 0, 0, "KKK", digests[4])]
    assert conversations.conversation_report(turns.limit(0), ids.limit(0)).collect() == []


def test_a_conversation_longer_than_a_batch(spark):
    # Made up: equal turns but for their number, some of them without an end.
    turns = spark.range(25_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.when(F.col("id") % 1000 < 2, "").otherwise(".")).alias("text"))
    edits = conversations.find_edits(turns)
    assert [(r.gaps, r.truncated, r.illegal, r.cost, r.audit) for r in edits.collect()] == [
        (0, 50, 0, 100, ("DD" + "K" * 998) * 25)]
    repaired = conversations.repair_turns(turns, edits)
    assert repaired.count() == 24_950
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(25_000) if i % 1000 > 1)
    assert conversations.conversation_digests(repaired).first().repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
