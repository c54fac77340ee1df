"""Similarity classes, components and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from kestrel.llm import decontaminate, jaccard
from kestrel.operators.components import connected_components
from tests.llm.rows import documents, odd_texts, prose


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(texts, size, percent):
    sets = {i: _shingles(t, size) for i, t in texts.items()}
    root, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], links[i]) for i in texts}


def _edited(text, edits, seed):
    words, chosen = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[chosen.randrange(len(words))] = f"new{chosen.randrange(999)}"
    return " ".join(words)


def _check(spark, texts, size, percent):
    found = jaccard.jaccard_classes(documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == _components(texts, size, percent)


def test_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 15)  # cuts the large family into blocks
    texts = {i: _edited(prose(i // 60, 120), i % 7, i) for i in range(120)}
    texts |= {500 + i: prose(9, 100) for i in range(5)} | {600: "one two", 601: "One  two", 602: "one", 603: None, 604: ""}
    _check(spark, texts, 3, 90)
    _check(spark, texts, 5, 80)


def test_an_id_with_a_family_text_and_others(spark):
    rows = [(1, prose(2, 60)), (2, prose(2, 60) + " extra"), (1, None), (2, " "), (2, prose(4, 70))]
    found = jaccard.jaccard_classes(documents(spark, rows), 5, 80).collect()
    want = [(len(_shingles(text, 5)), i, component, links) for (i, text), component, links in zip(rows, (1, 1, 1, 2, 2), (1, 1, 0, 0, 0))]
    assert sorted((r.n_shingles, r.doc_id, r.component_id, r.n_links) for r in found) == sorted(want)


def test_one_document_of_each_class_stays(spark):
    rows = odd_texts() + [(20, prose(2, 60) + " extra"), (21, prose(4, 60))]
    kept = jaccard.keep_one_of_each(documents(spark, rows)).collect()
    # Document 8 comes twice and 20 nearly repeats it, so one row stays; rows without text or words all stay.
    assert sorted(r.doc_id or 0 for r in kept) == sorted({i or 0 for i, _ in rows if i != 20})
    assert jaccard.keep_one_of_each(documents(spark, [])).count() == 0


def test_rows_are_told_apart_without_their_ids(spark):
    copied, unique = prose(2, 60), prose(4, 60)
    rows = [(None, copied), (3, copied), (5, copied), (5, unique), (None, prose(6, 60)), (None, prose(6, 60)), (7, None), (7, None)]
    kept = [(r.doc_id, r.text) for r in jaccard.keep_one_of_each(documents(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(3, copied), (5, unique), (None, prose(6, 60)), (7, None), (7, None)], key=str)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}}


def test_group_bound_loses_no_link():
    chosen = np.random.default_rng(3)
    base = chosen.integers(0, 1 << 60, 100, np.uint64)
    sets = [np.unique(np.append(base[chosen.random(100) < 0.96], chosen.integers(0, 1 << 60, 3, np.uint64))) for _ in range(90)]
    _, links = jaccard.link_block(sets, np.ones(90), None, 85)
    want = [sum(100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) for b in sets) - 1 for a in sets]
    assert links.tolist() == want and 0 < sum(want) < 90 * 89


def _passages(texts, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    out = {}
    for doc, text in texts.items():
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def test_passages_match_brute_force_and_are_removed(spark):
    items = [(1, prose(50, 25)), (2, prose(51, 12)), (3, "Zebra crossing!"), (4, None), (5, ""), (6, prose(50, 25)), (6, prose(50, 25))]
    texts = {i: t for i, t in odd_texts() if i is not None} | {
        20: prose(60, 30) + " " + prose(50, 25).upper() + " " + prose(61, 30), 21: "a ZEBRA - crossing.", 22: prose(51, 9),
        23: prose(51, 12) + prose(51, 12)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(documents(spark, texts), benchmark).withColumn(
        "n_hit", decontaminate.covered_words(decontaminate.F.col("hits"))).collect()
    want = _passages(texts, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    clean = {i for i, (_, hit, _) in want.items() if not hit}
    assert {r.doc_id for r in decontaminate.drop_contaminated(documents(spark, texts), benchmark).collect()} == clean
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(documents(spark, texts), benchmark).collect()}
    assert all(cut[i] == texts[i] for i in clean) and cut[21] == "a "
    assert cut[20] == prose(60, 30) + " " + prose(61, 30)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(documents(spark, texts), empty).count() == len(texts)
