"""The weekly schedule on hand-built visits that reach every rule."""

from __future__ import annotations

import pytest

from tests.helpers import one_document
from wayline.functions.text import base_name
from wayline.operators import schedule as ops
from wayline.plans import schedule as plans
from wayline.sources.documents import explode_entries, parse_documents, timeline_schema

# (entry_pos, name, start) -- every visit lasts three hours.
VISITS = [
    (0, "Zoo", "2019-01-07T09:00:00Z"),                    # Monday, first seen at 9
    (1, "Bakery", "2019-01-14T09:30:00Z"),                 # Monday, ties with Zoo
    (2, None, "2019-01-08T09:15:00Z"),                     # Tuesday, only unnamed
    (3, "Central Library East", "2019-01-09T14:00:00Z"),   # pools with the next row
    (4, "Central Library West", "2019-01-16T14:10:00Z"),
    (5, "Arcade", "2019-01-23T14:20:00Z"),                 # would win without truncation
    (6, "gym", "2019-01-10T18:00:00Z"),                    # first seen at 18
    (7, "Pool", "2019-01-17T18:05:00Z"),                   # upper case sorts first
    (8, "Home", "2019-06-30T00:00:00Z"),                   # exactly the end bound
    (9, "Late", "2019-06-30T01:00:00Z"),                   # dropped
    (10, "Early", "2018-12-31T23:59:59Z"),                 # dropped
]


@pytest.fixture(scope="module")
def schedule(spark):
    elements = []
    for _, name, start in VISITS:
        h = int(start[11:13]) + 3
        end = start[:11] + f"{h:02d}" + start[13:]
        location = {} if name is None else {"name": name}
        elements.append({"placeVisit": {"location": location,
                                        "duration": {"startTimestamp": start,
                                                     "endTimestamp": end}}})
    members = one_document(spark, {"timelineObjects": elements}).withColumn(
        "base_name", base_name("member_path"))
    parsed = parse_documents(members, schema=timeline_schema(segments=False))
    entries = explode_entries(parsed, ["member_id", "subject_id", "base_name"])
    visits = ops.schedule_visits(entries)
    counts = ops.slot_place_counts(visits)
    return visits, counts, ops.weekly_schedule(counts)


def test_visits_in_range(schedule):
    visits, _, _ = schedule
    assert sorted(r.entry_pos for r in visits.collect()) == list(range(9))


def test_wide_form(schedule):
    _, _, sched = schedule
    wide = {r.hour: r for r in ops.pivot_schedule(sched).collect()}
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert [wide[0][d] for d in days] == ["Home"] * 7
    assert [wide[9][d] for d in days] == ["Bakery", None, "Zoo", "Zoo", "Zoo", "Zoo", "Zoo"]
    assert [wide[14][d] for d in days] == ["Central Li"] * 7
    assert [wide[18][d] for d in days] == ["gym", "gym", "gym", "Pool", "gym", "gym", "gym"]
    for h in set(range(24)) - {0, 9, 14, 18}:
        assert all(wide[h][d] is None for d in days)


def test_fill_counts(schedule):
    _, _, sched = schedule
    r = ops.fill_counts(sched).first()
    assert (r.n_observed, r.n_unnamed, r.n_fallback, r.n_empty) == (4, 1, 23, 140)


def test_place_codes(schedule):
    _, _, sched = schedule
    codes = {r.place: r.place_code for r in ops.place_codes(sched).collect()}
    assert codes == {"Home": 0, "Bakery": 1, "Central Li": 2, "gym": 3, "Zoo": 4, "Pool": 5,
                     None: None}


def test_ranks_dense_with_first_seen_ties(schedule):
    _, counts, _ = schedule
    ranked = ops.rank_hourly_places(ops.hourly_place_counts(counts)).filter("hour = 9")
    assert [(r.place, r.rank) for r in ranked.orderBy("rank").collect()] == [
        ("Zoo", 1), ("Bakery", 2)]


def test_no_visits_no_rows(spark, schedule):
    visits, _, _ = schedule
    empty = ops.weekly_schedule(ops.slot_place_counts(visits.filter("false")))
    assert empty.count() == 0


def test_repartitioning_changes_nothing(schedule):
    visits, _, sched = schedule
    again = ops.weekly_schedule(ops.slot_place_counts(visits.repartition(7)))
    assert sorted(again.collect()) == sorted(sched.collect())


def test_jobs_take_another_range_and_name_length(spark, data_root):
    tables = f"{data_root}/sf0.01"
    later = {"start": "2019-08-01T00:00:00Z", "end": "2021-06-30T00:00:00Z"}
    rows = plans.schedule_visits(spark, tables, name_length=4, **later).collect()
    assert rows and min(r.start_datetime for r in rows).isoformat() >= "2019-08-01"
    assert max(len(r.place) for r in rows if r.place) == 4
    slots = plans.weekly_schedule(spark, tables, **later)
    assert slots.count() == 168 * len({r.subject_id for r in rows})
