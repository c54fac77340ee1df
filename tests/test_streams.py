"""Streams read tables of any number of files, and take up where they ended."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import streams
from kestrel.streaming import jobs as S
from tests.helpers import data_root

JOBS = {
    "ingest_files": (streams.stream_ingest_files_job, "tv_logs"),
    "word_count": (streams.stream_word_count_job, "documents"),
    "running_sum": (streams.stream_running_sum_job, "events"),
    "latest_by_key": (streams.stream_latest_by_key_job, "events"),
    "route": (streams.stream_route_job, "events"),
    "periodic_report": (streams.stream_periodic_report_job, "events"),
    "reliable_sink": (streams.stream_reliable_sink_job, "access_logs"),
    "fan_out": (streams.stream_fan_out_job, "incidents"),
}


def _sorted(df):
    # Sums of doubles depend on the order in which files arrive.
    return sorted(tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.collect()) \
        if df.columns != ["total", "rows"] else [tuple(round(v, 3) for v in df.first())]


@pytest.mark.parametrize("name", JOBS)
def test_a_table_of_several_files_resumes_to_the_result_of_one_file(spark, tmp_path, name):
    job, table = JOBS[name]
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), f"{table}.parquet"))
    one, many, work = (str(tmp_path / d) for d in ("one", "many", "work"))
    rows.coalesce(1).write.parquet(f"{one}/{table}.parquet")
    first, later = rows.randomSplit([0.5, 0.5], seed=1)
    first.repartition(3).write.parquet(f"{many}/{table}.parquet")
    job(spark, many, work)
    later.repartition(2).write.mode("append").parquet(f"{many}/{table}.parquet")
    resumed = _sorted(job(spark, many, work))
    assert resumed == _sorted(job(spark, one))
    assert _sorted(job(spark, many, work)) == resumed


def test_too_large_squares_cost_only_their_own_row(spark):
    messages = spark.createDataFrame([("a", "5000000000"), ("b", "7"), ("c", "x")], "key string, value string")
    assert {r.key: r.squared for r in S.map_values(messages).collect()} == {"a": None, "b": 49, "c": None}
