"""The whole pipeline on small tables: what goes, what stays, and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose

ADDED = ["n_tokens", "ids", "restored", "corrected"]


@pytest.fixture
def run(spark, tmp_path):
    """Runs all stages over documents, 200 labelled ones and a benchmark of one item."""
    def over(rows):
        labels = [(i, int(i < 100), 0) for i in range(200)]
        for name, table in {"documents": rows, "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                            "benchmark": spark.createDataFrame([(1, prose(900, 12))], "item_id long, text string")}.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))
    return over


def labelled():
    """A hundred texts of plain prose, and a hundred that repeat one word."""
    return {i: prose(i, 80) if i < 100 else " ".join([prose(i, 1)] * 80) for i in range(200)}


def test_stages_take_effect_and_keep_clean_documents(spark, run):
    good = labelled()
    rows = documents(spark, good | {
        300: good[7] + " end", 301: f"{prose(901, 40)} {prose(900, 12)} {prose(902, 40)}",
        302: f"{prose(903, 60)} password: hunter2222 {prose(904, 20)}"})  # a made-up password
    cleaned = run(rows)
    assert cleaned.columns == rows.columns + ADDED
    found = {r.doc_id: r for r in cleaned.collect()}
    assert found.keys() == set(range(100)) | {302}
    assert all(found[i].text == good[i] and found[i].restored for i in range(100))
    assert "hunter" not in found[302].text and "[SECRET]" in found[302].text and found[302].n_chars == len(found[302].text)
    assert all(r.score == 9.0 and r.predicted == 9 for r in found.values())  # the documents' own columns


def test_odd_rows_pass_through_every_stage(spark, run):
    rows = documents(spark, list(labelled().items()) + [(i and i + 1000, text) for i, text in odd_texts()])
    kept = run(rows).where("doc_id IS NULL OR doc_id >= 1000").collect()
    assert [r.doc_id for r in kept].count(None) == 1  # plain prose without an id
    assert [r.doc_id for r in kept].count(1008) == 1  # one of two equal rows
    assert [r.doc_id for r in kept].count(1004) == 1  # a very long text, whole
    assert all(len(r.text or "") == (r.n_chars or 0) for r in kept)


def test_an_empty_table_gives_an_empty_table(spark, run):
    cleaned = run(documents(spark, []))
    assert cleaned.columns[-4:] == ADDED and cleaned.agg(F.count("*")).first()[0] == 0
