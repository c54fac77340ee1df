"""Every table job against an independent DuckDB statement of its result, at sf0.01."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import (access, audience, datetimes, interests, patrol, profiles, reports, response, streams, sync,
                           tags, tasks, text, traffic, viewers)
from tests.helpers import assert_same, data_root, duck

MODULES = {
    audience: ["parse_viewing_logs", "expand_minutes", "concurrent_viewers", "channel_audience",
               "program_audience", "channel_daily", "program_daily", "channel_ratings", "program_ratings"],
    patrol: ["clean_tracks", "road_segments", "radius_join", "radius_pairs", "corridor_join", "segment_point_counts",
             "segment_density", "road_incident_counts", "track_day_parts", "spatial_blind_roads",
             "incident_blind_roads", "temporal_blind_roads", "classify_roads", "road_report", "road_coverage_trend"],
    profiles: ["merge_profiles", "resolve_identities", "membership_join", "filter_by_nested_tags", "unnest_profile_fields"],
    tags: ["decayed_tag_scores", "user_tag_documents"],
    sync: ["pending_changes", "apply_changes", "sync_table", "import_tables", "snapshot_diff",
           "upsert_rows", "delete_rows", "get_rows", "has_rows", "sync_drift"],
    tasks: ["scan_user_day", "scan_prefix", "scan_range", "scan_columns", "update_where", "delete_where",
            "to_cells", "export_family", "split_time_keys", "with_row_key"],
    access: ["import_access_logs", "pv_uv", "bulk_load_sorted", "compact_daily_files"],
    reports: ["equi_join", "top_per_group", "number_rows", "group_rows", "total_sort", "secondary_sort",
              "running_total", "distinct_rows", "assign_bands", "daily_sales", "format_rows", "run_sql",
              "row_count", "filter_time_range", "filter_compound", "pack_collections",
              "unpack_collections", "read_matching_files"],
    datetimes: ["parse_times", "format_times", "week_keys", "day_bounds", "shift_times", "time_gaps",
               "period_flags", "next_periods"],
    text: ["word_count", "materialize_counts", "tokenize", "top_lines", "top_words", "anagram_groups"],
    streams: ["stream_ingest_files", "stream_word_count", "stream_running_sum", "stream_latest_by_key",
              "stream_union", "stream_route", "stream_periodic_report", "stream_reliable_sink",
              "stream_fan_out"],
    traffic: ["stream_hourly_traffic", "subscriber_state", "traffic_cube"],
    response: ["incident_response", "patrol_shifts", "incident_hotspots"],
    viewers: ["box_daily_minutes", "audience_flow"],
    interests: ["related_tags"],
}

CASES = [(mod, name) for mod, names in MODULES.items() for name in names]


@pytest.fixture(scope="module")
def con():
    return duck(data_root("sf0.01"))


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, con, mod, name):
    job = getattr(mod, f"{name}_job")
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_same(job(spark, data_root("sf0.01")), con, sql)


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_job_on_odd_rows(spark, mod, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(mod, f"{name}_job")(spark, root), duck(root), getattr(mod, f"{name.upper()}_SQL"))
