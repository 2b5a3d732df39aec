"""Streaming jobs: stop, restart with late files, and the batch result at the end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.helpers import one_document
from wayline.plans import ingest, profile, schedule
from wayline.sources.tables import branch_tables, read_segments
from wayline.streaming import common, daily_counts, ingest_stream, weekly_schedule


def _split_copy(spark, src, dst, n, order):
    """Write ``src`` into ``n`` part files, returning them in ``order``."""
    spark.read.parquet(src).repartitionByRange(n, order).write.parquet(dst)
    return sorted(f for f in os.listdir(dst) if f.startswith("part-"))


def _feed(src_dir, files, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    for f in files:
        os.link(os.path.join(src_dir, f), os.path.join(dst_dir, f))


@pytest.mark.parametrize("merge_every", [2, 20])
def test_daily_counts_survive_restart(spark, data_root, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(common, "MERGE_EVERY", merge_every)
    tables = os.path.join(data_root, "odd")
    staging = f"{scratch}/all"
    files = _split_copy(spark, f"{tables}/activity_segments.parquet", staging, 4, "id")
    live = f"{scratch}/live"
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    _feed(staging, files[:2], live)
    daily_counts.start_daily_counts(spark, live, out, ckpt, max_files=1).awaitTermination()
    _feed(staging, files[2:], live)  # late rows, old dates included
    daily_counts.start_daily_counts(spark, live, out, ckpt, max_files=1).awaitTermination()
    daily_counts.start_daily_counts(spark, live, out, ckpt).awaitTermination()  # nothing new
    got = daily_counts.current_daily_counts(spark, out)
    want = profile.daily_activity_counts(spark, tables)
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect(), "daily counts")


def test_weekly_schedule_follows_replaced_documents(spark, data_root, scratch, monkeypatch):
    """Copies arrive in any order, one file per batch, with restarts in between."""
    monkeypatch.setattr(common, "MERGE_EVERY", 3)
    tables = os.path.join(data_root, "odd")
    staging, live, out, ckpt = (f"{scratch}/{name}" for name in ("members", "live", "out", "ckpt"))
    files = _split_copy(spark, f"{tables}/export_members.parquet", staging, 7, "landed_at")
    for part in (files[5:], files[:3], files[3:5]):  # the latest copies come first
        _feed(staging, part, live)
        weekly_schedule.start_schedule(spark, live, out, ckpt, max_files=1).awaitTermination()
    got, want = weekly_schedule.current_schedule(spark, out), schedule.weekly_schedule(spark, tables)
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect(), "schedule")
    # A corrupt copy that is later than all others takes the visits of its document away.
    gone = spark.read.parquet(f"{tables}/export_members.parquet").withColumn("content", F.lit("{")).withColumn(
        "landed_at", F.lit("2030-01-01").cast("timestamp")).withColumn("member_id", F.col("member_id") + 1_000_000)
    gone.coalesce(1).write.parquet(f"{scratch}/gone")
    _feed(f"{scratch}/gone", [f for f in os.listdir(f"{scratch}/gone") if f.startswith("part-")], live)
    weekly_schedule.start_schedule(spark, live, out, ckpt).awaitTermination()
    assert weekly_schedule.current_schedule(spark, out).collect() == []


def test_ingest_stream_matches_batch_and_ids_grow(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    staging = f"{scratch}/members"
    files = _split_copy(spark, f"{tables}/export_members.parquet", staging, 3, "landed_at")
    live, out, ckpt = f"{scratch}/live", f"{scratch}/out", f"{scratch}/ckpt"
    seg_table = f"{tables}/activity_segments.parquet"
    stored = branch_tables(spark, tables, f"{scratch}/tables")
    _feed(staging, files[:1], live)
    ingest_stream.start_ingest(spark, live, stored, out, ckpt).awaitTermination()
    _feed(staging, files[1:], live)
    ingest_stream.start_ingest(spark, live, stored, out, ckpt).awaitTermination()
    got = ingest_stream.ingest_outcomes(spark, out)
    want = ingest.ingest_takeout_exports(spark, tables)
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect(), "outcomes")

    seg_new = spark.read.parquet(f"{out}/activity_segments")
    batch_rows = ingest.new_segment_rows(spark, tables)
    assert seg_new.count() == batch_rows.count()
    assert seg_new.select("id").distinct().count() == seg_new.count()
    base_max = spark.read.parquet(seg_table).agg({"id": "max"}).first()[0]
    assert seg_new.agg({"id": "min"}).first()[0] > base_max
    cols = [c for c in batch_rows.columns if c != "id"]
    assert_same_rows(cols, seg_new.select(cols).collect(), cols,
                     batch_rows.select(cols).collect(), "new segment rows")

    # The stored tables hold the new rows, and a batch that is repeated adds nothing.
    total = read_segments(spark, stored).count()
    assert total == spark.read.parquet(seg_table).count() + seg_new.count()
    members = spark.read.parquet(live)
    ingest_stream.ingest_batch(members, 0, (0, 0), stored, out)
    assert read_segments(spark, stored).count() == total


def test_ingest_batches_continue_ids_without_reading_rows_again(spark, scratch, monkeypatch):
    def not_needed(rows):
        raise AssertionError("a batch knows its largest ids from writing them")

    monkeypatch.setattr(ingest_stream, "_largest_id", not_needed)
    trip, visit = {"activitySegment": {"confidence": "HIGH"}}, {"placeVisit": {"visitConfidence": 90}}
    batches = [[trip, trip, visit], [], [visit, {"placeVisit": {"visitConfidence": 1}}], None, [trip, visit]]
    for k, elements in enumerate(batches):
        members = one_document(spark, {"timelineObjects": elements}, archive=f"exports/{k}.zip")
        ingest_stream.ingest_batch(members if elements is not None else members.limit(0), k, (7, 0),
                                   f"{scratch}/tables", f"{scratch}/out")
    tops = spark.read.parquet(f"{scratch}/out/high_water").orderBy("batch_id").collect()
    assert [(r.max_segment_id, r.max_visit_id) for r in tops] == [(9, 1), (9, 1), (9, 2), (9, 2), (10, 3)]
    assert sorted(r.id for r in read_segments(spark, f"{scratch}/tables").collect()) == [8, 9, 10]
