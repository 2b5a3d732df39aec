"""Summaries, period statistics and approximate aggregates on small frames."""

from __future__ import annotations

import math
import random

from wayline.operators import stats


def test_six_number_summary(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None),
                                ("b", None)], "subject_id string, v double")
    got = {r.subject_id: r for r in stats.six_number_summary(df, "v").collect()}
    a = got["a"]
    assert (a.n_values, a.min, a.q1, a.median, a.mean, a.q3, a.max, a.n_null) == (
        4, 1.0, 1.75, 2.5, 4.0, 4.75, 10.0, 1)
    b = got["b"]
    assert (b.n_values, b.min, b.median, b.mean, b.n_null) == (0, None, None, None, 1)


def test_period_mode_counts_keep_more_than_five(spark):
    rows = [("s", "P", "WALK")] * 6 + [("s", "P", "DRIVE")] * 5 + [("s", "P", None)] * 9
    df = spark.createDataFrame(rows, "subject_id string, period string, travel_mode string")
    assert [(r.travel_mode, r["count"]) for r in stats.period_mode_counts(df).collect()] == [
        ("WALK", 6)]


def test_period_distance_stats_all_null(spark):
    df = spark.createDataFrame([("s", "P", None), ("s", "P", None), ("s", "Q", 1.0),
                                ("s", "Q", 4.0)], "subject_id string, period string, distance_meters double")
    got = {r.period: (r.avg_distance, r.median_distance)
           for r in stats.period_distance_stats(df).collect()}
    assert got == {"P": (None, None), "Q": (2.5, 2.5)}


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(7)
    values = [rnd.uniform(-50, 500) for _ in range(5000)]
    df = spark.createDataFrame([("s", v) for v in values], "subject_id string, v double")
    r = stats.approx_quantiles(df, "v").first()
    ordered = sorted(values)
    n = len(values)
    for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert got in values
        rank = ordered.index(got)
        assert abs(rank - p * n) <= 0.01 * n


def test_approx_distinct_places(spark):
    rows = [("s", f"p{i % 700}") for i in range(3000)] + [("s", None), ("t", None)]
    df = spark.createDataFrame(rows, "subject_id string, place_id string")
    got = {r.subject_id: (r.n_rows, r.n_places_approx)
           for r in stats.approx_distinct_places(df).collect()}
    assert got["t"] == (1, 0)
    assert got["s"][0] == 3001
    assert abs(got["s"][1] - 700) <= 0.05 * 700


def test_activity_span_odd_rows(spark):
    import datetime as dt
    d = dt.date
    seg = spark.createDataFrame(
        [("a", d(2019, 1, 31)), ("a", d(2019, 1, 31)), ("a", d(2019, 3, 2)), ("a", None),
         ("c", None)],
        "subject_id string, start_date date")
    vis = spark.createDataFrame(
        [("a", d(2019, 2, 1)), ("b", d(2020, 5, 5)), ("b", d(2020, 5, 6))],
        "subject_id string, start_date date")
    got = {r.subject_id: tuple(r)[1:] for r in stats.activity_span(seg, vis).collect()}
    assert got == {
        # repeated day counted once; February counts from the visit alone
        "a": (d(2019, 1, 31), d(2019, 3, 2), 2, d(2019, 2, 1), d(2019, 2, 1), 1, 3),
        # visits only
        "b": (None, None, 0, d(2020, 5, 5), d(2020, 5, 6), 2, 1),
        # only an unparsable start: kept, with no dates
        "c": (None, None, 0, None, None, 0, 0),
    }


def test_exact_quantiles_of_ties_nulls_and_negatives(spark):
    draw = random.Random(3)
    values = {"a": [draw.choice([0.0, 1.5, -2.0, 7.25]) for _ in range(301)],
              "b": [draw.lognormvariate(3, 2) for _ in range(500)], "c": [5.0], "d": [None, None],
              None: [1.0, None, 2.0], "e": [-1e9, 1e9, 0.25, 0.25, 1e-9]}
    rows = [(key, v) for key, group in values.items() for v in group]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    found = {r.k: r for r in stats.six_number_summary(df, "v", ["k"]).collect()}
    assert set(found) == set(values)
    for key, group in values.items():
        known = sorted(v for v in group if v is not None)
        got = [found[key].q1, found[key].median, found[key].q3]
        if not known:
            assert got == [None] * 3
            continue
        for p, q in zip((0.25, 0.5, 0.75), got, strict=True):
            place = (len(known) - 1) * p
            low, high = known[math.floor(place)], known[math.ceil(place)]
            assert math.isclose(q, low + (high - low) * (place - math.floor(place)), rel_tol=1e-12, abs_tol=1e-9)
    assert stats.six_number_summary(df, "v", []).first().n_values == sum(v is not None for _, v in rows)
