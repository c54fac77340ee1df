"""Readers and writers: exact round trips through files the tests write."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from kestrel.sources import tables


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_run_sql_binds_parameters(spark):
    v = spark.createDataFrame([(1, "x'; DROP"), (2, "y")], "k int, s string")
    got = tables.run_sql(spark, "SELECT k FROM t WHERE s = :s", {"s": "x'; DROP"}, {"t": v}).collect()
    assert [r.k for r in got] == [1]
