"""Inferred travel modes: accuracy on stored trips, and no use of a trip's own mode."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from wayline.operators.modes import infer_travel_modes
from wayline.plans import profile

COLUMNS = ("id long, start_timestamp string, end_timestamp string, start_latitude double, start_longitude double, "
           "end_latitude double, end_longitude double, distance_meters double, travel_mode string, subject_id string")
AT = ("2020-01-01T10:00:00Z", "2020-01-01T10:30:00Z")


def trip(key, meters, mode, subject="s", times=AT, to=(None, None)):
    return (key, *times, 1.0, 1.0, *to, meters, mode, subject)


def inferred(spark, rows):
    result = infer_travel_modes(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(result) == len(rows)
    return {r.id: r.inferred_mode for r in result}


def test_modes_follow_distance_and_speed(spark):
    walks = [trip(k, 800.0, "WALK", f"s{k}") for k in range(20)]
    drives = [trip(k, 30_000.0, "DRIVE", f"s{k}") for k in range(20, 60)]
    unknown = [
        trip(100, 810.0, None), trip(101, 30_100.0, None),
        trip(102, None, None, to=(1.0, 1.0073)),  # about 810 m in a straight line
        trip(103, 800.0, None, times=(None, "not-a-time")), trip(104, None, None, times=(None, None)),
        trip(105, float("nan"), None), trip(106, -5.0, None)]
    found = inferred(spark, walks + drives + unknown)
    assert [found[k] for k in range(100, 107)] == ["WALK", "DRIVE", "WALK", "WALK", "DRIVE", "DRIVE", "DRIVE"]


def test_a_trip_and_its_repeats_are_no_examples(spark):
    others = [trip(k, 500.0, mode, f"s{k}") for k, mode in enumerate(["WALK"] * 6 + ["BICYCLE"] * 6)]
    for own in ("WALK", "BICYCLE", "FERRY", None):
        repeats = [trip(k, 500.0, own, "me") for k in range(50, 90)]
        found = inferred(spark, others + repeats)
        assert {found[k] for k in range(50, 90)} == {"BICYCLE"}  # a tie, without the repeats
    assert inferred(spark, [trip(1, 5.0, "WALK"), trip(2, 5.0, "DRIVE")]) == {1: None, 2: None}
    assert inferred(spark, [trip(1, 5.0, "WALK"), trip(2, 6.0, None)]) == {1: None, 2: "WALK"}
    assert inferred(spark, []) == {}


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_better_than_the_most_frequent_mode(spark, data_root, dataset):
    rows = profile.infer_travel_modes(spark, os.path.join(data_root, dataset)).collect()
    known = [r for r in rows if r.travel_mode is not None]
    most = Counter(r.travel_mode for r in known).most_common(1)[0][1]
    assert all(r.inferred_mode for r in rows)
    assert sum(r.travel_mode == r.inferred_mode for r in known) >= most + 0.03 * len(known)


def test_completed_counts_hold_every_located_trip(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    stored = {(r.subject_id, r.travel_mode): r["count"] for r in profile.travel_mode_bar_counts(spark, tables).collect()}
    complete = {(r.subject_id, r.travel_mode): r["count"] for r in profile.completed_travel_mode_counts(spark, tables).collect()}
    assert sum(complete.values()) == sum(stored.values())
    assert all(mode is not None for _, mode in complete)
    assert all(complete[key] >= n for key, n in stored.items() if key[1] is not None)
