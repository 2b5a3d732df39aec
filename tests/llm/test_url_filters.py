"""Captures judged by filter lists as of their fetch time."""

import datetime as dt

from wayline.llm.url_filters import filter_captures


def day(k):
    return dt.datetime(2024, 1, k)


ENTRIES = [
    ("spam", "*.b.com", "add", day(5)), ("spam", "b.com", "remove", day(10)), ("spam", "b.com", "add", day(10)),
    ("spam", "b.com", "add", day(20)), ("ads", "http://x.b.com/Ads/", "add", day(1)), ("ads", None, "add", day(1)),
    ("ads", "c.com", "add", None), ("ads", "c.com", "lost", day(1)),
]
CAPTURES = [
    ("http://X.b.com/q", day(4), []), ("http://x.b.com/q", day(5), ["spam"]),
    ("http://x.b.com/ads/1", day(9), ["ads", "spam"]), ("http://b.com:80/ads", day(10), []),
    ("http://b.com", day(21), ["spam"]), ("http://b.com", day(21), ["spam"]), ("http://ab.com", day(21), []),
    (None, day(5), []), ("http://b.com", None, []), ("::bad url", day(6), []), ("http://c.com", day(9), []),
]


def test_patterns_of_any_depth(spark):
    entries = spark.createDataFrame(
        [("ads", "a.com/x/y/z", "add", day(1)), ("spam", "a.com/x/y/z/4/5/", "add", day(1))],
        "list string, pattern string, action string, listed_at timestamp")
    expected = {"http://a.com/x/y/z": ["ads"], "http://a.com/x/y/z/4/5/6?q": ["ads", "spam"],
                "http://a.com/x/y": [], "http://a.com/x/y/zz/4/5": []}
    captures = spark.createDataFrame([(url, day(2)) for url in expected], "url string, fetched_at timestamp")
    assert {r.url: r.blocked_by for r in filter_captures(captures, entries).collect()} == expected


def test_lists_count_as_they_were(spark):
    entries = spark.createDataFrame(ENTRIES, "list string, pattern string, action string, listed_at timestamp")
    rows = [(k, url, time, "x") for k, (url, time, _) in enumerate(CAPTURES)]
    captures = spark.createDataFrame(rows, "id int, url string, fetched_at timestamp, pattern string")
    found = {r.id: (r.blocked, r.blocked_by) for r in filter_captures(captures, entries).collect()}
    assert found == {k: (bool(lists), lists) for k, (_, _, lists) in enumerate(CAPTURES)}
    assert filter_captures(captures.limit(0), entries).collect() == []
    assert not any(r.blocked for r in filter_captures(captures, entries.limit(0)).collect())
    plan = filter_captures(captures, entries)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan
