"""Changes between years, routines, occupancy and the population's trips, against plain
versions over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import assert_same_rows
from wayline.operators import occupancy, routines, stats
from wayline.plans import places, profile, schedule

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def named_visits(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = schedule.schedule_visits_frame(spark, tables, None, None, None).selectExpr(
        "subject_id", "place", "base_name", "entry_pos", "day_of_week", "hour",
        "unix_micros(start_datetime) at").where("place is not null").collect()
    return tables, [(r, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["at"])) for r in rows]


def test_schedule_changes(spark, named_visits):
    tables, visits = named_visits
    counts = defaultdict(Counter)
    for r, start in visits:
        counts[r.subject_id, start.year, r.day_of_week, r.hour][r.place] += 1
    best = {slot: min((-n, place) for place, n in c.items()) for slot, c in counts.items()}
    wanted = []
    for (subject, year, day, hour), (n, place) in best.items():
        before = best.get((subject, year - 1, day, hour))
        if before and before[1] != place:
            wanted.append((subject, year, day, hour, before[1], place, -before[0], -n))
    found = schedule.schedule_changes(spark, tables)
    assert wanted
    assert_same_rows(found.columns, found.collect(), found.columns, wanted)


def plain_runs(days, more_than=5):
    seen = defaultdict(set)
    for (subject, date), names in days.items():
        for size in range(3, len(names) + 1):
            for at in range(len(names) - size + 1):
                seen[subject, tuple(names[at:at + size])].add(date)
    kept = {k: len(v) for k, v in seen.items() if len(v) > more_than}
    covered = {(subject, part, n) for (subject, run), n in kept.items() for part in (run[1:], run[:-1])}
    return [(subject, " > ".join(run), len(run), n) for (subject, run), n in kept.items() if (subject, run, n) not in covered]


def test_routine_sequences(spark, named_visits):
    tables, visits = named_visits
    days = defaultdict(list)
    for r, start in sorted(visits, key=lambda v: (v[1], v[0].base_name, v[0].entry_pos)):
        names, name = days[r.subject_id, start.date()], r.place.replace(">", "")
        if not names or names[-1] != name:
            names.append(name)
    found = schedule.routine_sequences(spark, tables)
    assert_same_rows(found.columns, found.collect(), found.columns, plain_runs(days))


def test_long_routines(spark):
    draw = random.Random(1)
    days = {(subject, dt.date(2020, 1, 1) + dt.timedelta(days=k)): draw.choice([list("abcabcd"), list("xabcab"), list("dcb")])
            for subject in "st" for k in range(40)}
    rows = [(*key, at, [name]) for key, names in days.items() for at, name in enumerate(names, 1)]
    found = routines.frequent_runs(spark.createDataFrame(rows, "subject_id string, date date, at int, route array<string>"))
    assert_same_rows(found.columns, found.collect(), found.columns, plain_runs(days))
    assert max(r.n_places for r in found.collect()) == 7


def plain_peaks(rows):
    """Counts people at every instant at which something changes."""
    result = []
    for place in {r[1] for r in rows if r[1] is not None}:
        mine = [(s, a, b) for s, p, a, b in rows if p == place and b > a]
        times = sorted({t for _, a, b in mine for t in (a, b)})
        steps = [(len({s for s, x, y in mine if x <= t < y}), t, after) for t, after in zip(times, times[1:])]
        if steps:
            most = max(n for n, _, _ in steps)
            peak = [(a, b) for n, a, b in steps if n == most]
            result.append((place, most, peak[0][0], sum((b - a).total_seconds() for a, b in peak) / 60, len({s for s, _, _ in mine})))
    return result


def test_peak_occupancy(spark):
    draw, rows = random.Random(4), []
    for _ in range(300):
        start = dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(hours=draw.randint(0, 1200))
        rows.append((draw.choice("abcdefg"), draw.choice(["p", "q", None]), start, start + dt.timedelta(hours=draw.choice([-1, 0, 1, 5, 400]))))
    visits = spark.createDataFrame(rows + rows[:50], "subject_id string, place_id string, start_ts timestamp, end_ts timestamp")
    found = occupancy.peak_occupancy(visits)
    assert_same_rows(found.columns, found.collect(), found.columns, plain_peaks(rows))


def test_occupancy_of_overlapping_visits(spark):
    def hour(n):
        return dt.datetime(2020, 3, 1, tzinfo=UTC) + dt.timedelta(hours=n)

    # Nested, repeated and touching visits, somebody without a name, a visit of several weeks.
    rows = [("a", "p", hour(0), hour(9)), ("a", "p", hour(2), hour(3)), ("a", "p", hour(2), hour(3)),
            ("a", "p", hour(9), hour(12)), ("b", "p", hour(12), hour(14)), (None, "p", hour(8), hour(10)),
            (None, "p", hour(1), hour(2)), ("c", "q", hour(0), hour(800)), ("a", "q", hour(300), hour(300)),
            ("a", None, hour(0), hour(1)), ("b", "r", hour(5), None), ("b", "r", None, hour(5))]
    visits = spark.createDataFrame(rows, "subject_id string, place_id string, start_ts timestamp, end_ts timestamp")
    found = occupancy.peak_occupancy(visits)
    assert_same_rows(found.columns, found.collect(), found.columns, [
        ("p", 2, hour(1), 180.0, 3), ("q", 1, hour(0), 48000.0, 1)])


def test_occupancy_moves_visits_twice(spark, data_root):
    found = places.place_peak_occupancy(spark, os.path.join(data_root, "sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The visits move per person and per place; levels, peaks and the people of a place are small.
    assert plan.count("Exchange hashpartitioning") == 6
    assert plan.count("Window ") == 2


def test_stored_occupancy(spark, data_root):
    tables = os.path.join(data_root, "odd")
    visits = spark.read.parquet(f"{tables}/place_visits.parquet")
    frame = places.with_parsed_times(visits).where("place_id is not null and start_ts is not null and end_ts is not null")
    rows = [(r.subject_id, r.place_id, *(dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=t) for t in (r.a, r.b)))
            for r in frame.selectExpr("subject_id", "place_id", "unix_micros(start_ts) a", "unix_micros(end_ts) b").collect()]
    found = places.place_peak_occupancy(spark, tables)
    assert_same_rows(found.columns, found.collect(), found.columns, plain_peaks(rows))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_population_change(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    trips = spark.read.parquet(f"{tables}/activity_segments.parquet").drop("id").distinct()
    days = defaultdict(Counter)
    frame = profile.analysis.segment_analysis_frame(trips)
    for r in frame.where("start_date is not null").select("subject_id", "start_date").collect():
        days[r.subject_id][r.start_date] += 1
    ratios = defaultdict(list)
    for counts in days.values():
        before = [n for day, n in counts.items() if day < dt.date(2020, 3, 1)]
        months = defaultdict(list)
        for day, n in counts.items():
            if day >= dt.date(2020, 3, 1) and before:
                months[day.replace(day=1)].append(n)
        for month, found in months.items():
            ratios[month].append(np.mean(found) / np.mean(before))
    wanted = [(month, len(v), *map(float, np.quantile(v, [0.25, 0.5, 0.75]))) for month, v in ratios.items()]
    found = profile.pandemic_population_change(spark, tables)
    assert wanted
    assert_same_rows(found.columns, found.collect(), found.columns, wanted)


def test_change_dates(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    days = defaultdict(Counter)
    for r in profile.distinct_trip_dates(spark, tables).where("start_date is not null").collect():
        days[r.subject_id][r.start_date] += 1
    days = {k: c for k, c in list(days.items())[:25] if len(c) >= 56}
    found = {r.subject_id: r for r in profile.mobility_change_dates(spark, tables).collect()}
    assert len(days) > 5
    for subject, counts in days.items():
        dates = sorted(counts)
        n = [counts[d] for d in dates]

        def spread(values):
            return sum(Fraction(v) ** 2 for v in values) - Fraction(sum(values)) ** 2 / len(values)

        cost, at = min((spread(n[:k]) + spread(n[k:]), k) for k in range(28, len(n) - 27))
        row = found[subject]
        assert row.change_date == dates[at]
        assert [row.trips_before, row.trips_after] == pytest.approx([np.mean(n[:at]), np.mean(n[at:])])
        assert row.explained == pytest.approx(float(1 - cost / spread(n)))


def test_change_date_of_even_days(spark):
    rows = [("even", dt.date(2020, 1, 1) + dt.timedelta(days=k)) for k in range(60)]
    rows += [("short", day) for _, day in rows[:55]] + [("short", None)]
    found = stats.change_dates(spark.createDataFrame(rows, "subject_id string, start_date date")).collect()
    assert [tuple(r) for r in found] == [("even", dt.date(2020, 1, 29), 1.0, 1.0, None)]


def test_schedule_forecast(spark, named_visits):
    tables, visits = named_visits
    known, first, last = dt.datetime(2019, 1, 1), dt.datetime(2019, 7, 1), dt.datetime(2020, 1, 1)
    plan = {(r.subject_id, r.day_of_week, r.hour): r for r in schedule.weekly_schedule(spark, tables).collect()}
    names = defaultdict(Counter)
    for r, start in visits:
        if known <= start <= dt.datetime(2019, 6, 30):
            names[r.subject_id][r.place[:10]] += 1
    wanted = {(r.subject_id, r.fill_source): [0, 0, 0] for r in plan.values()}
    for r, start in visits:
        slot = plan.get((r.subject_id, r.day_of_week, r.hour))
        if slot and first <= start < last:
            usual = min(names[r.subject_id], key=lambda p: (-names[r.subject_id][p], p), default=None)
            hit = [1, slot.place == r.place[:10], usual == r.place[:10]]
            total = wanted[r.subject_id, slot.fill_source]
            wanted[r.subject_id, slot.fill_source] = [a + b for a, b in zip(total, hit)]
    found = schedule.schedule_forecast(spark, tables)
    assert_same_rows(found.columns, found.collect(), found.columns, [(*k, *v) for k, v in wanted.items()])
