"""Every report that has DuckDB SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from wayline.plans import documents, ingest, places, profile, quality, schedule
from wayline.plans.sql import reference_sql
from wayline.streaming import daily_counts, ingest_stream

JOBS = {
    **{n: getattr(documents, n) for n in (
        "archive_contents", "select_timeline_members", "stage_latest_documents",
        "conflicting_document_copies", "validate_timeline_documents",
        "explode_timeline_entries")},
    **{n: getattr(ingest, n) for n in (
        "ingest_takeout_exports", "new_segment_rows", "new_visit_rows",
        "upsert_segment_rows", "upsert_visit_rows", "confidence_filter_report")},
    **{n: getattr(quality, n) for n in (
        "coordinate_filter_report", "timestamp_parse_report",
        "dedupe_activity_segments", "dedupe_place_visits")},
    **{n: getattr(profile, n) for n in (
        "segment_analysis_frame", "visit_analysis_frame", "segment_duration_summary",
        "segment_distance_summary", "visit_duration_summary", "mobility_profile",
        "travel_mode_counts", "travel_mode_bar_counts", "distinct_place_count",
        "daily_activity_counts", "visit_map_points", "period_daily_counts",
        "period_distance_stats", "period_mode_counts", "activity_density",
        "pandemic_comparison", "subject_activity_span")},
    **{n: getattr(schedule, n) for n in (
        "schedule_visits", "hourly_place_counts", "slot_modal_place",
        "rank_hourly_places", "top_hourly_place", "weekly_schedule",
        "weekly_schedule_wide", "schedule_place_codes", "schedule_fill_counts",
        "schedule_load_audit", "schedule_before_after", "schedule_slot_confidence")},
    "monthly_contacts": places.monthly_contacts,
    "daily_activity_counts_stream": daily_counts.daily_activity_counts_stream,
    "ingest_exports_stream": ingest_stream.ingest_exports_stream,
}
SQL = reference_sql()


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, dataset, name):
    tables_dir = os.path.join(data_root, dataset)
    df = JOBS[name](spark, tables_dir)
    got = df.collect()
    cols, rows = duckdb_rows(tables_dir, SQL[name])
    assert_same_rows(df.columns, got, cols, rows, f"{name}@{dataset}")
