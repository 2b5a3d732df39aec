"""Reports on a few archive members, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import SEM, members_frame
from wayline.sources import members


@pytest.fixture(scope="module")
def archives(spark):
    def day(number):
        return dt.datetime(2020, 1, number)

    march = SEM + "2020/2020_MARCH.json"
    return members_frame(spark, [
        (1, "a", "one.zip", march, day(2), "{}"), (2, "a", "one.zip", SEM, day(1), None),
        (3, "a", "one.zip", "__MACOSX/" + march, day(2), "junk"), (4, "a", "one.zip", SEM + "2020/2020_MAY.JSON", day(2), "{}"),
        (5, "a", "two.zip", march, day(3), "{ }"), (6, "a", "two.zip", SEM + "2020/old/2020_MARCH.json", day(3), "{}"),
        (7, "b", "three.zip", march, day(4), "{}"), (8, "b", "three.zip", SEM + "2020/2020_MAY.json", day(4), None),
        (9, "b", "four.zip", SEM + "2020/2020_MAY.json", day(5), ""), (10, "b", "four.zip", march, day(5), "{}")])


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_archive_contents(archives):
    found = members.archive_contents(archives).selectExpr("*", "day(first_landed_at) as day")
    assert rows(found, "archive_path", "subject_id", "n_members", "n_semantic", "n_directories", "n_other", "day") == [
        ("four.zip", "b", 2, 2, 0, 0, 5), ("one.zip", "a", 4, 1, 1, 2, 1), ("three.zip", "b", 2, 2, 0, 0, 4),
        ("two.zip", "a", 2, 2, 0, 0, 3)]


def test_timeline_members(archives):
    assert rows(members.select_timeline_members(archives), "member_id", "base_name") == [
        (1, "2020_MARCH.json"), (5, "2020_MARCH.json"), (6, "2020_MARCH.json"), (7, "2020_MARCH.json"),
        (8, "2020_MAY.json"), (9, "2020_MAY.json"), (10, "2020_MARCH.json")]


def test_conflicting_copies(archives):
    # The copies of b's March are equal; a missing text differs from an empty one.
    assert rows(members.conflicting_document_copies(archives), "subject_id", "base_name", "n_copies", "n_versions") == [
        ("a", "2020_MARCH.json", 3, 2), ("b", "2020_MAY.json", 2, 2)]
