"""Monthly contacts against a comparison of all pairs of visits."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from wayline.operators.contacts import monthly_contacts

UTC = dt.timezone.utc
COLUMNS = "subject_id string, place_id string, start_ts timestamp, end_ts timestamp"
MONTHS = [dt.datetime(2020 + k // 12, k % 12 + 1, 1, tzinfo=UTC) for k in range(30)]


def plain_contacts(rows):
    result = []
    for first, following in zip(MONTHS, MONTHS[1:]):
        stays = defaultdict(list)
        for subject, place, start, end in rows:
            if place is not None and start and end and max(start, first) < min(end, following):
                stays[subject].append((place, max(start, first), min(end, following)))
        pairs = [(a, b) for a, b in combinations(sorted(stays), 2) if any(
            p == q and max(s, t) < min(e, f) for p, s, e in stays[a] for q, t, f in stays[b])]
        if stays:
            alone = len(stays) - len({x for pair in pairs for x in pair})
            result.append((first.date(), len(stays), len(pairs), alone, 2 * len(pairs) / len(stays)))
    return result


def found(spark, rows):
    return sorted(tuple(r) for r in monthly_contacts(spark.createDataFrame(rows, COLUMNS)).collect())


def invented_visits(n, seed):
    draw = random.Random(seed)
    for _ in range(n):
        start = MONTHS[0] + dt.timedelta(minutes=30 * draw.randrange(48 * 150))
        minutes = draw.choice([-60, 0, 30, 30, 60, 600, 60 * 24 * 40])
        yield (f"s{draw.randrange(25)}", draw.choice(["station", "station", "office", "", None, f"home{draw.randrange(9)}"]),
               draw.choice([start] * 20 + [None]), start + dt.timedelta(minutes=minutes))


def test_contacts_equal_all_pairs(spark):
    rows = list(invented_visits(500, 3))
    wanted = plain_contacts(rows)
    assert any(0 < n_alone < n_people for _, n_people, _, n_alone, _ in wanted)
    assert found(spark, rows) == wanted


def test_repeated_and_split_visits_change_nothing(spark):
    rows = list(invented_visits(200, 4))
    split = []
    for subject, place, start, end in rows:
        if start and end > start:
            middle = start + (end - start) / 3
            split += [(subject, place, start, middle), (subject, place, middle, end)]
    assert found(spark, split + split[::3]) == found(spark, rows)


def test_touching_visits_do_not_meet(spark):
    noon = dt.datetime(2020, 1, 31, 12, tzinfo=UTC)
    hour, midnight = dt.timedelta(hours=1), dt.datetime(2020, 2, 1, tzinfo=UTC)
    rows = [("a", "x", noon, noon + hour), ("b", "x", noon + hour, midnight), ("c", "x", midnight - hour, midnight + hour)]
    assert found(spark, rows) == [(dt.date(2020, 1, 1), 3, 1, 1, 2 / 3), (dt.date(2020, 2, 1), 1, 0, 1, 0.0)]


def test_no_visits(spark):
    assert found(spark, []) == []
