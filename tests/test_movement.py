"""Time budgets and trips between places against plain versions on invented histories."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from tests.compare import assert_same_rows
from wayline.operators import movement
from tests.helpers import SEM, members_frame, write_tables
from wayline.plans import movement as jobs

UTC = dt.timezone.utc
DAY = dt.datetime(2020, 2, 28, tzinfo=UTC)


def element(kind, start, end, place=None, home=False, confidence=None):
    def text(t):
        return t if t is None or isinstance(t, str) else t.strftime("%Y-%m-%dT%H:%M:%S") + random.choice(["Z", ""])

    duration = {"startTimestamp": text(start), "endTimestamp": text(end)}
    if kind == "segment":
        return {"activitySegment": {"duration": duration, "confidence": confidence}}
    location = {"placeId": place, "semanticType": "TYPE_HOME" if home else "TYPE_WORK"}
    return {"placeVisit": {"duration": duration, "location": location}}


def history(draw, n, days):
    """(kind, start, end, place, home, confidence), many of them with equal or touching times."""
    rows = []
    for _ in range(n):
        start = DAY + dt.timedelta(minutes=10 * draw.randint(0, days * 144))
        end = start + dt.timedelta(minutes=10 * draw.choice([-3, 0, 1, 2, 5, 12, 60, 200, 300]))
        kind = draw.choice(["segment", "visit"])
        rows.append((kind, start, end, draw.choice(["p", "q", "r", None]) if kind == "visit" else None,
                     draw.random() < 0.4, draw.choice([None, "HIGH", "low"])))
    return rows


def stored(spark, folder, histories):
    members = [(k, subject, "a.zip", f"{SEM}2020/{k}.json", dt.datetime(2021, 1, 1),
                {"timelineObjects": [element(*row) for row in rows] + [{}, element("visit", "junk", DAY)]})
               for k, (subject, rows) in enumerate(histories)]
    return write_tables(folder, export_members=members_frame(spark, members))


@pytest.mark.parametrize("days", [2, 100])
def test_time_budget(spark, scratch, days):
    draw = random.Random(days)
    histories = [(subject, history(draw, 60, days)) for subject in "aab"]
    wanted = defaultdict(set)
    for subject, rows in histories:
        for kind, start, end, _, home, _ in rows:
            rank = 2 if kind == "segment" else 0 if home else 1
            while start < end:
                wanted[subject, start].add(rank)
                start += dt.timedelta(minutes=10)
    totals = defaultdict(lambda: [0.0, 0.0, 0.0])
    for (subject, start), ranks in wanted.items():
        totals[subject, start.date()][min(ranks)] += 10
    tables = stored(spark, scratch, histories + histories[:1])  # repeated elements change nothing
    found = jobs.daily_time_budget(spark, tables)
    assert_same_rows(found.columns, found.collect(), found.columns, [(*k, *v) for k, v in totals.items()])

    shares = jobs.pandemic_time_use(spark, tables).collect()
    assert {(r.subject_id, r.period) for r in shares} == {
        (s, "Pre-Pandemic" if d < dt.date(2020, 3, 1) else "Pandemic") for s, d in totals}
    assert sum(r.n_days for r in shares) == len(totals)
    assert all(abs(r.home_share + r.elsewhere_share + r.travel_share - 1) < 1e-9 for r in shares)


@pytest.mark.parametrize("days", [3, 150])
def test_trips_between_places(spark, scratch, days):
    draw = random.Random(days)
    histories = [(subject, history(draw, 70, days)) for subject in "aab"] + [("trips", [("segment", DAY, DAY, None, False, None)])]
    visits, minutes, hour = defaultdict(list), defaultdict(list), dt.timedelta(minutes=60)
    for k, (subject, rows) in enumerate(histories):
        visits[subject] += [(start, f"{k}.json", pos, end, place)
                            for pos, (kind, start, end, place, _, _) in enumerate(rows) if kind == "visit"]
    for subject, rows in histories:
        for kind, start, end, _, _, confidence in rows:
            if kind == "segment" and confidence != "low":
                before = [v for v in visits[subject] if v[0] <= start]
                latest = min((v for v in before if v[0] == max(before)[0]), default=None)
                following = min((v for v in visits[subject] if v[0] > start), default=None)
                minutes[subject, latest[4] if latest and latest[3] >= start - hour else None,
                        following[4] if following and following[0] <= end + hour else None].append(
                            (end - start).total_seconds() / 60)
    found = jobs.trips_between_places(spark, stored(spark, scratch, histories))
    assert_same_rows(found.columns, found.collect(), found.columns,
                     [(*k, len(v), float(median(v))) for k, v in minutes.items()])


def test_span_over_midnight(spark):
    spans = spark.createDataFrame(
        [("s", "travel", dt.datetime(2020, 3, 1, 23, 30, tzinfo=UTC), dt.datetime(2020, 3, 3, tzinfo=UTC))],
        "subject_id string, activity string, start_ts timestamp, end_ts timestamp")
    assert sorted(map(tuple, movement.daily_time_budget(spans).collect())) == [
        ("s", dt.date(2020, 3, 1), 0.0, 0.0, 30.0), ("s", dt.date(2020, 3, 2), 0.0, 0.0, 1440.0)]
