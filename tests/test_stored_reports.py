"""Reports on a few stored rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from tests.helpers import write_tables
from wayline.plans import profile, quality

SEGMENTS = ("id long, start_timestamp string, end_timestamp string, start_latitude double, start_longitude double, "
            "end_latitude double, end_longitude double, distance_meters double, confidence string, travel_mode string, "
            "subject_id string, source_file string, entry_pos int")
VISITS = ("id long, place_name string, place_id string, address string, latitude double, longitude double, "
          "start_timestamp string, end_timestamp string, visit_confidence double, subject_id string, "
          "source_file string, entry_pos int")


def trip(key, subject, start, meters, lat=0.0, pos=0):
    return (key, start, "2020-01-01", lat, 0.0, None, None, meters, "HIGH", None, subject, "f", pos)


def visit(key, subject, name, lat, start="2020-01-01T00:00:00+01:00"):
    return (key, name, "p", None, lat, 2.0, start, None, 80.0, subject, "f", 0)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    trips = [
        trip(5, "a", "2020-02-29T23:30:00Z", 10.0), trip(3, "a", "2020-02-29T23:30:00Z", 10.0),  # stored twice
        trip(6, "a", "2020-02-29 08:00:00", 40.0, pos=1),
        trip(7, "a", "2020-02-29T23:30:00-01:00", None, pos=2),  # in UTC this is March
        trip(8, "a", "", 5.0, lat=None, pos=3), trip(9, "b", None, 7.0)]
    visits = [visit(1, "a", "Home", 1.0), visit(2, "a", "Home", 1.0), visit(4, "c", None, None, "2020-01-01"), visit(3, "c", None, 0.0)]
    return write_tables(str(tmp_path_factory.mktemp("stored")), activity_segments=spark.createDataFrame(trips, SEGMENTS),
                        place_visits=spark.createDataFrame(visits, VISITS))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_coordinates(spark, tables):
    assert rows(quality.coordinate_filter_report(spark, tables)) == [("a", 5, 4, 2, 2), ("b", 1, 1, 0, 0), ("c", 0, 0, 2, 1)]


def test_timestamps(spark, tables):
    assert rows(quality.timestamp_parse_report(spark, tables)) == [
        ("activity_segments", "a", 5, 0, 1, 0, 5), ("activity_segments", "b", 1, 1, 0, 0, 1),
        ("place_visits", "a", 2, 0, 0, 2, 0), ("place_visits", "c", 2, 0, 1, 2, 0)]


def test_repeated_rows(spark, tables):
    assert rows(quality.dedupe_activity_segments(spark, tables), "id", "n_copies") == [(3, 2), (6, 1), (7, 1), (8, 1), (9, 1)]
    assert rows(quality.dedupe_place_visits(spark, tables), "id", "n_copies") == [(1, 2), (3, 1), (4, 1)]


def test_map_points(spark, tables):
    assert rows(profile.visit_map_points(spark, tables), "id", "subject_id", "longitude", "latitude", "place_name") == [
        (1, "a", 2.0, 1.0, "Home"), (2, "a", 2.0, 1.0, "Home"), (3, "c", 2.0, 0.0, None)]


def test_before_and_after(spark, tables):
    found = profile.pandemic_comparison(spark, tables)
    assert rows(found, "subject_id", "period", "n_trips", "n_days", "avg_distance", "median_distance") == [
        ("a", "Pandemic", 1, 1, None, None), ("a", "Pre-Pandemic", 3, 1, 20.0, 10.0), ("b", None, 1, 0, 7.0, 7.0)]
