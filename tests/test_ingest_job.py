"""The batch ingest appends both tables, quarantines bad documents and stages copies;
a failed run leaves the tables as they were."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from tests.helpers import SEM
from wayline.plans import ingest, quality, reingest
from wayline.sources.tables import read_segments, read_visits


def is_semantic(member):
    return member.member_path.startswith(SEM) and member.member_path.endswith(".json") and member.content is not None


def elements(content):
    """Kinds of the trips and visits of a document, none if it isn't valid."""
    try:
        doc = json.loads(content)
    except ValueError:
        return []
    found = doc.get("timelineObjects") if isinstance(doc, dict) else None
    kinds = ["segment" if e.get("activitySegment") is not None else
             "visit" if e.get("placeVisit") is not None else None for e in found or []]
    return [k for k in kinds if k]


def _tables(spark, src, dst):
    for name in ("activity_segments", "place_visits"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")


def test_ingest_appends_and_reports(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    _tables(spark, src, scratch)
    before = spark.read.parquet(f"{scratch}/activity_segments.parquet").count()
    members = spark.read.parquet(f"{src}/export_members.parquet")
    report = ingest.run_ingest(spark, members, scratch, f"{scratch}/quarantine.parquet",
                               f"{scratch}/staged.parquet").collect()
    added = sum(r.n_segments for r in report)
    after = read_segments(spark, scratch)
    assert after.count() == before + added
    assert after.select("id").distinct().count() == after.count()
    bad = {r.member_id for r in report if r.status != "ok"}
    quarantined = {r.member_id for r in spark.read.parquet(f"{scratch}/quarantine.parquet").collect()}
    assert quarantined == bad
    staged = spark.read.parquet(f"{scratch}/staged.parquet")
    assert staged.count() == ingest.stage_latest_documents(members).count()


def test_failed_ingest_leaves_tables_unchanged(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    _tables(spark, src, scratch)
    blocker = f"{scratch}/quarantine.parquet"
    with open(blocker, "w") as f:
        f.write("not a folder")
    members = spark.read.parquet(f"{src}/export_members.parquet")
    before = sorted(spark.read.parquet(f"{scratch}/activity_segments.parquet").collect())
    with pytest.raises(Exception):
        ingest.run_ingest(spark, members, scratch, blocker, f"{scratch}/staged.parquet")
    after = sorted(read_segments(spark, scratch).collect())
    assert after == before


def test_rerun_with_skip_stored_adds_nothing(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    _tables(spark, src, scratch)
    members = spark.read.parquet(f"{src}/export_members.parquet")
    args = (f"{scratch}/quarantine.parquet", f"{scratch}/staged.parquet")
    ingest.run_ingest(spark, members, scratch, *args, skip_stored=True).collect()
    counts = (read_segments(spark, scratch).count(), read_visits(spark, scratch).count())
    ingest.run_ingest(spark, members, scratch, *args, skip_stored=True).collect()
    assert (read_segments(spark, scratch).count(), read_visits(spark, scratch).count()) == counts


def test_first_ingest_creates_the_tables(spark, data_root, scratch):
    members = spark.read.parquet(f"{data_root}/odd/export_members.parquet")
    report = ingest.run_ingest(spark, members, scratch, f"{scratch}/quarantine.parquet",
                               f"{scratch}/staged.parquet").collect()
    assert read_segments(spark, scratch).count() == sum(r.n_segments for r in report) > 0
    assert read_visits(spark, scratch).count() == sum(r.n_visits for r in report) > 0
    assert read_segments(spark, scratch).agg({"id": "min"}).first()[0] == 1


def _die(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("job", ["ingest", "reingest", "repair"])
def test_job_that_dies_changes_nothing_and_can_be_repeated(spark, data_root, scratch, monkeypatch, job):
    _tables(spark, os.path.join(data_root, "odd"), scratch)
    members = spark.read.parquet(f"{data_root}/odd/export_members.parquet")
    module, run = {
        "ingest": (ingest, lambda: ingest.run_ingest(
            spark, members, scratch, f"{scratch}/quarantine.parquet", f"{scratch}/staged.parquet")),
        "reingest": (reingest, lambda: reingest.reingest(spark, members, scratch)),
        "repair": (quality, lambda: quality.repair_table(spark, scratch, "place_visits")),
    }[job]

    def content():
        return sorted(map(str, read_segments(spark, scratch).collect() + read_visits(spark, scratch).collect()))

    before = content()
    with monkeypatch.context() as patched:
        patched.setattr(module, "publish_version", _die)  # all rows are written by then
        with pytest.raises(KeyboardInterrupt):
            run()
    assert content() == before
    run()
    assert content() != before
    quarantine = f"{scratch}/quarantine.parquet"
    if os.path.exists(quarantine):
        bad = spark.read.parquet(quarantine)
        assert bad.count() == bad.select("member_id").distinct().count()


def test_second_writer_is_refused(spark, data_root, scratch, monkeypatch):
    _tables(spark, os.path.join(data_root, "sf0.001"), scratch)
    publish = quality.publish_version

    def other_first(*args):
        publish(*args)
        publish(*args)

    monkeypatch.setattr(quality, "publish_version", other_first)
    with pytest.raises(RuntimeError, match="another job"):
        quality.repair_table(spark, scratch, "place_visits")


def test_repair_keeps_one_of_equal_rows(spark, data_root, scratch):
    _tables(spark, os.path.join(data_root, "odd"), scratch)
    rows = [tuple(r) for r in read_visits(spark, scratch).collect()]
    quality.repair_table(spark, scratch, "place_visits")
    kept = {}
    for row in sorted(rows, reverse=True):
        kept[row[1:]] = row
    assert sorted(map(str, map(tuple, read_visits(spark, scratch).collect()))) == sorted(map(str, kept.values()))
    assert len(kept) < len(rows)


def _by_document(rows):
    """(subject, base name) -> how many stored rows come from such a document."""
    return Counter((r.subject_id, r.source_file.rpartition("/")[2]) for r in rows)


def test_reingest_replaces_documents(spark, data_root, scratch):
    _tables(spark, os.path.join(data_root, "odd"), scratch)
    members = spark.read.parquet(f"{data_root}/odd/export_members.parquet")
    best, entries = {}, {}
    for m in members.collect():
        if is_semantic(m):
            found = elements(m.content)
            if found:
                key = (m.subject_id, m.member_path.rpartition("/")[2])
                copy = (m.landed_at, m.archive_path, m.member_path, m.member_id)
                if key not in best or copy > best[key]:
                    best[key], entries[key] = copy, found
    before = [read_segments(spark, scratch).collect(), read_visits(spark, scratch).collect()]
    first = {(r.subject_id, r.base_name): r for r in reingest.reingest(spark, members, scratch).collect()}
    after = [read_segments(spark, scratch).collect(), read_visits(spark, scratch).collect()]
    assert {k: r.member_id for k, r in first.items()} == {k: copy[3] for k, copy in best.items()}
    old, new = [_by_document(rows) for rows in before], [_by_document(rows) for rows in after]
    for key, row in first.items():
        assert [row.n_segments_removed, row.n_visits_removed] == [counts[key] for counts in old]
        assert [row.n_segments_added, row.n_visits_added] == [new[0][key], new[1][key]] == [
            entries[key].count("segment"), entries[key].count("visit")]
    for k in (0, 1):
        kept = {r.id: r for r in before[k] if (r.subject_id, r.source_file.rpartition("/")[2]) not in first}
        assert {r.id: r for r in after[k] if r.id <= max(x.id for x in before[k])} == kept
        assert len({r.id for r in after[k]}) == len(after[k])
    for row in reingest.reingest(spark, members, scratch).collect():  # removes what the first run added
        earlier = first[row.subject_id, row.base_name]
        assert (row.n_segments_removed, row.n_visits_removed) == (earlier.n_segments_added, earlier.n_visits_added)
        assert (row.n_segments_added, row.n_visits_added) == (earlier.n_segments_added, earlier.n_visits_added)
