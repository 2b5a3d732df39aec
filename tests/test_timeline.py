"""Ingest rules on a hand-built document covering the awkward cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import SEM, members_frame, one_document
from wayline.operators import analysis, stats, timeline
from wayline.operators.schedule import loadable_visits
from wayline.sources.documents import entry_counts, explode_entries, parse_documents

DOC = {"timelineObjects": [
    {"activitySegment": {"confidence": "HIGH", "distance": 1200, "waypointPath": {"travelMode": "WALK"},
                         "startLocation": {"latitudeE7": 401234567, "longitudeE7": -1001234567},
                         "endLocation": {"latitudeE7": 401300000, "longitudeE7": -1001300000},
                         "duration": {"startTimestamp": "2020-02-29T23:50:00Z",
                                      "endTimestamp": "2020-03-01T00:10:30.600Z"}}},
    {"activitySegment": {"confidence": "low", "distance": 5}},
    {"activitySegment": {"startLocation": {"latitudeE7": 0, "longitudeE7": 0},
                         "duration": {"startTimestamp": "2020-03-01T00:00:00Z",
                                      "endTimestamp": "2020-02-29T23:55:00Z"}}},
    {"activitySegment": {"confidence": "medium", "startLocation": {"latitudeE7": 400000000}}},
    {"activitySegment": {"confidence": "HIGH", "distance": 300, "waypointPath": {"travelMode": "DRIVE"},
                         "startLocation": {"latitudeE7": 410000000, "longitudeE7": -1010000000},
                         "duration": {"startTimestamp": "not-a-time",
                                      "endTimestamp": "2020-03-02T08:00:00Z"}}},
    {"placeVisit": {"visitConfidence": 50,
                    "location": {"name": "Home", "placeId": "p1", "address": "1 Example St",
                                 "latitudeE7": 400000000, "longitudeE7": -1000000000},
                    "duration": {"startTimestamp": "2020-03-01T23:30:00-05:00",
                                 "endTimestamp": "2020-03-02T06:00:00Z"}}},
    {"placeVisit": {"visitConfidence": 49, "location": {"name": "Office"},
                    "duration": {"startTimestamp": "2020-03-02T09:00:00Z",
                                 "endTimestamp": "2020-03-02T17:00:00Z"}}},
    {"placeVisit": {"location": {"name": "No end"},
                    "duration": {"startTimestamp": "2020-03-03T09:00:00Z"}}},
    {"placeVisit": {"visitConfidence": 90,
                    "location": {"latitudeE7": 420000000, "longitudeE7": -1020000000},
                    "duration": {"startTimestamp": "2020-03-04T12:00:00Z",
                                 "endTimestamp": "2020-03-04T12:30:00Z"}}},
    {"activitySegment": {}, "placeVisit": {"visitConfidence": 99, "location": {"name": "Both"},
                                           "duration": {"startTimestamp": "2020-03-05T07:00:00Z",
                                                        "endTimestamp": "2020-03-05T08:00:00Z"}}},
    {"somethingElse": {}},
]}


@pytest.fixture(scope="module")
def entries(spark):
    parsed = parse_documents(one_document(spark, DOC))
    return explode_entries(parsed, ["member_id", "subject_id", "archive_path", "member_path"])


def test_kept_segments_and_labels(entries):
    rows = timeline.candidate_segment_rows(entries).orderBy("entry_pos").collect()
    assert [(r.entry_pos, r.confidence) for r in rows] == [
        (0, "HIGH"), (2, "UNKNOWN"), (3, "MEDIUM"), (4, "HIGH"), (9, "UNKNOWN")]
    first = rows[0]
    assert (first.start_latitude, first.start_longitude) == (40.1234567, -100.1234567)
    assert rows[2].start_longitude is None


def test_kept_visits(entries):
    rows = timeline.candidate_visit_rows(entries).orderBy("entry_pos").collect()
    assert [r.entry_pos for r in rows] == [5, 8]


def test_threshold_zero(entries):
    segs = timeline.candidate_segment_rows(entries, threshold=0).count()
    vis = timeline.candidate_visit_rows(entries, threshold=0).orderBy("entry_pos").collect()
    assert segs == 6
    assert [r.entry_pos for r in vis] == [5, 6, 7, 8]
    assert vis[2].visit_confidence is None


def test_analysis_of_stored_segments(entries):
    seg = timeline.candidate_segment_rows(entries)
    frame = analysis.segment_analysis_frame(seg).orderBy("entry_pos").collect()
    assert [r.entry_pos for r in frame] == [0, 2, 4]
    assert [None if r.duration_minutes is None else round(r.duration_minutes, 6)
            for r in frame] == [20.51, -5.0, None]
    assert [r.period for r in frame] == ["Pre-Pandemic", "Pandemic", None]
    assert frame[0].day_of_week == "Sat" and frame[0].hour == 23
    modes = {r.travel_mode: r["count"] for r in
             stats.travel_mode_counts(analysis.located_segments(seg), []).collect()}
    assert modes == {"WALK": 1, "DRIVE": 1}
    bars = {r.travel_mode: r["count"] for r in
            stats.travel_mode_counts(analysis.located_segments(seg), [], True).collect()}
    assert bars == {"WALK": 1, "DRIVE": 1, None: 1}


def test_distinct_places_count_null_once(entries):
    vis = analysis.located_visits(timeline.candidate_visit_rows(entries))
    assert stats.distinct_place_count(vis, []).first().n_places == 2


def test_schedule_population(entries):
    rows = loadable_visits(entries.withColumn("base_name", F.lit("x"))).orderBy("entry_pos")
    got = rows.collect()
    assert [r.entry_pos for r in got] == [5, 6, 8, 9]
    assert got[0].start_datetime == dt.datetime(2020, 3, 2, 4, 30)


def test_document_statuses(spark):
    # Made-up documents for the status rules: missing key, empty array, truncated
    # text, a byte-order mark, a JSON null array and a pretty-printed object.
    docs = members_frame(spark, [
        (1, "s", "a.zip", SEM + "a.json", dt.datetime(2021, 1, 1), '{"x": 1}'),
        (2, "s", "a.zip", SEM + "b.json", dt.datetime(2021, 1, 1), '{"timelineObjects": []}'),
        (3, "s", "a.zip", SEM + "c.json", dt.datetime(2021, 1, 1), '{"timelineObjects": ['),
        (4, "s", "a.zip", SEM + "d.json", dt.datetime(2021, 1, 1), '﻿{"timelineObjects": []}'),
        (5, "s", "a.zip", SEM + "e.json", dt.datetime(2021, 1, 1), '{"timelineObjects": null}'),
        (6, "s", "a.zip", SEM + "f.json", dt.datetime(2021, 1, 1),
         '{\n "timelineObjects": [\n  {"placeVisit": {}}, {"activitySegment": null}\n ]\n}'),
    ])
    got = {r.member_id: (r.status, r.n_visit_entries, r.n_other_entries)
           for r in entry_counts(parse_documents(docs)).collect()}
    assert got == {1: ("missing_key", 0, 0), 2: ("ok", 0, 0), 3: ("corrupt", 0, 0),
                   4: ("corrupt", 0, 0), 5: ("missing_key", 0, 0), 6: ("ok", 1, 1)}


def test_numeric_name_is_text_when_stored_and_null_in_schedule(spark):
    doc = {"timelineObjects": [{"placeVisit": {
        "visitConfidence": 80, "location": {"name": 123},
        "duration": {"startTimestamp": "2019-02-01T10:00:00Z", "endTimestamp": "2019-02-01"}}}]}
    parsed = parse_documents(one_document(spark, doc))
    ent = explode_entries(parsed, ["member_id", "subject_id", "archive_path", "member_path"])
    assert timeline.candidate_visit_rows(ent).first().place_name == "123"
    sched = loadable_visits(ent.withColumn("base_name", F.lit("x"))).first()
    assert sched.place is None
    assert sched.end_datetime == dt.datetime(2019, 2, 1)


def test_only_whole_json_objects_are_documents(spark):
    # Made-up texts around one valid document.
    doc = '{"timelineObjects": [{"placeVisit": {}}]}'
    texts = {f"{doc} junk": "corrupt", doc + doc: "corrupt", f"{doc},{doc}": "corrupt",
             doc.replace('"', "'"): "corrupt", doc[:-1]: "corrupt", "": "corrupt", "5": "corrupt",
             f"[{doc}]": "corrupt", "{}],[{}": "corrupt", f" {doc}\n": "ok", doc: "ok"}
    rows = [(k, "s", "a.zip", f"{SEM}{k}.json", dt.datetime(2021, 1, 1), text) for k, text in enumerate(texts)]
    rows.append((99, "s", "a.zip", f"{SEM}n.json", dt.datetime(2021, 1, 1), None))
    found = {r.member_id: r.status for r in parse_documents(members_frame(spark, rows)).collect()}
    assert found == {**dict(enumerate(texts.values())), 99: "corrupt"}


def test_fields_of_other_types_only_cost_themselves(spark):
    doc = {"timelineObjects": [
        {"activitySegment": {"distance": "12", "startLocation": {"latitudeE7": 4.5e8, "longitudeE7": "x"}}},
        {"placeVisit": {"visitConfidence": "80", "location": {"latitudeE7": True}}}]}
    parsed = parse_documents(one_document(spark, doc))
    ent = explode_entries(parsed, ["member_id", "subject_id", "archive_path", "member_path"])
    trip = timeline.candidate_segment_rows(ent).first()
    assert (trip.distance_meters, trip.start_latitude, trip.start_longitude) == (12.0, 45.0, None)
    visit = timeline.candidate_visit_rows(ent).first()
    assert (visit.visit_confidence, visit.latitude) == (80.0, None)


def test_documents_are_parsed_once(spark, data_root):
    entries = timeline.timeline_entries(spark.read.parquet(f"{data_root}/sf0.001/export_members.parquet"))
    plan = timeline.candidate_segment_rows(entries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
