"""Command-line entry points read raw inputs and replace their outputs on a rerun."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kestrel.plans import access, audience, patrol, profiles, sync, tags, text
from tests.helpers import data_root


def _tables(name: str) -> str:
    return os.path.join(data_root("sf0.001"), f"{name}.parquet")


def test_audience_ratings_from_text_files(spark):
    work = tempfile.mkdtemp(prefix="cli-tv-")
    logs = os.path.join(work, "logs")
    spark.read.parquet(_tables("tv_logs")).select("line").write.text(logs)
    out, quarantine = os.path.join(work, "ratings"), os.path.join(work, "bad")
    args = ["channel-ratings", "--input", logs, "--output", out, "--quarantine", quarantine]
    audience.main(args)
    audience.main(args)
    got = spark.read.parquet(out)
    want = audience.channel_ratings_job(spark, data_root("sf0.001"))
    assert got.count() == want.count() > 0
    assert spark.read.parquet(quarantine).count() > 0


def test_patrol_classify_and_clean(spark):
    work = tempfile.mkdtemp(prefix="cli-patrol-")
    out = os.path.join(work, "labels")
    patrol.main(["classify", "--vertices", _tables("road_vertices"), "--tracks", _tables("patrol_tracks"),
                 "--incidents", _tables("incidents"), "--output", out])
    assert spark.read.parquet(out).count() == patrol.classify_roads_job(spark, data_root("sf0.001")).count()
    ok, bad = os.path.join(work, "ok"), os.path.join(work, "bad")
    patrol.main(["clean", "--tracks", _tables("patrol_tracks"), "--output", ok, "--quarantine", bad])
    total = spark.read.parquet(_tables("patrol_tracks")).count()
    assert spark.read.parquet(ok).count() + spark.read.parquet(bad).count() == total


def test_word_count_writes_delimited_text(spark):
    work = tempfile.mkdtemp(prefix="cli-wc-")
    src = os.path.join(work, "docs")
    spark.read.parquet(_tables("documents")).select("text").write.text(src)
    out = os.path.join(work, "counts")
    text.main(["--input", src, "--output", out])
    text.main(["--input", src, "--output", out])
    lines = spark.read.option("sep", "\t").schema("word string, count long").csv(out)
    assert lines.count() > 0 and lines.where(F.col("count") <= 0).count() == 0


def test_tag_load_and_documents(spark):
    work = tempfile.mkdtemp(prefix="cli-tags-")
    daily = os.path.join(work, "daily")
    tagrows = spark.read.parquet(_tables("user_tags"))
    for (day,) in tagrows.select("file_day").distinct().orderBy("file_day").limit(3).collect():
        part = tagrows.where(F.col("file_day") == day).drop("file_day")
        part.coalesce(1).write.option("sep", "\t").csv(os.path.join(daily, f"d{day}"))
        folder = os.path.join(daily, f"d{day}")
        name = [f for f in os.listdir(folder) if f.startswith("part-")][0]
        os.rename(os.path.join(folder, name), os.path.join(daily, f"tags_{day}.txt"))
    table = os.path.join(work, "table")
    tags.main(["load", "--input", daily, "--output", table])
    first = tags.loaded_days(spark, table).count()
    assert first == 3
    docs = os.path.join(work, "docs")
    tags.main(["documents", "--input", table, "--output", docs])
    assert spark.read.parquet(docs).count() > 0


def test_profiles_from_json_lines(spark):
    work = tempfile.mkdtemp(prefix="cli-profiles-")
    src = os.path.join(work, "docs")
    spark.read.parquet(_tables("user_docs")).write.json(src)
    out = os.path.join(work, "merged")
    profiles.main(["--input", src, "--format", "json", "--output", out])
    assert spark.read.parquet(out).count() == profiles.merge_profiles_job(spark, data_root("sf0.001")).count()


def test_sync_and_import_entry_points(spark):
    work = tempfile.mkdtemp(prefix="cli-sync-")
    state = os.path.join(work, "state")
    spark.read.parquet(_tables("sync_state")).write.parquet(state)
    sync.main(["sync", "--source", _tables("positions"), "--log", _tables("position_log"),
               "--copy", _tables("position_copy"), "--state", state, "--output", os.path.join(work, "snap")])
    assert spark.read.parquet(state).count() == 5
    sync.main(["import", "--source", _tables("positions"), "--output", os.path.join(work, "wh"),
               "--text-export", os.path.join(work, "txt")])
    assert spark.read.parquet(os.path.join(work, "wh", "positions")).count() == \
        spark.read.parquet(_tables("positions")).count()


def test_access_import_and_compact(spark):
    work = tempfile.mkdtemp(prefix="cli-access-")
    src = os.path.join(work, "logs")
    spark.read.parquet(_tables("access_logs")).select("line").write.text(src)
    out = os.path.join(work, "keyed")
    access.main(["import", "--input", src, "--output", out])
    assert spark.read.parquet(out).count() > 0
