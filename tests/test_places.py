"""Places against a comparison of all pairs of visits."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from wayline.operators import places

COLUMNS = "id long, subject_id string, latitude double, longitude double, place_name string"


def plain_labels(rows, distance=100.0):
    """id -> smallest id in its place, from the great-circle distances of all pairs."""
    labels = {}
    for subject in {r[1] for r in rows}:
        mine = sorted(r for r in rows if r[1] == subject and r[2] is not None and r[3] is not None)
        lat, lon = np.radians([r[2] for r in mine]), np.radians([r[3] for r in mine])
        parent = list(range(len(mine)))

        def root(k):
            while parent[k] != k:
                k = parent[k]
            return k

        for k in range(len(mine)):
            half = np.sin((lat - lat[k]) / 2) ** 2 + np.cos(lat) * np.cos(lat[k]) * np.sin((lon - lon[k]) / 2) ** 2
            for other in np.flatnonzero(2 * places.EARTH_RADIUS * np.arcsin(np.sqrt(half)) <= distance):
                low, high = sorted((root(k), root(int(other))))
                parent[high] = low
        labels |= {r[0]: mine[root(k)][0] for k, r in enumerate(mine)}
    return labels


def scattered(centres, n, spread, draw):
    """Invented visits around some points, ``spread`` metres apart on average."""
    rows = []
    for k in range(n):
        lat, lon = draw.choice(centres)
        lat += draw.gauss(0, spread) / 111_195
        lon += draw.gauss(0, spread) / 111_195 / max(math.cos(math.radians(lat)), 1e-9)
        rows.append((k, draw.choice("ab"), min(max(lat, -90.0), 90.0), (lon + 180) % 360 - 180, draw.choice(["x", "y", None])))
    return rows


@pytest.mark.parametrize("centres, spread", [
    ([(10.0, 20.0), (10.003, 20.0), (10.0, 20.004)], 90),
    ([(47.3, 8.5 + k * 0.0013) for k in range(40)], 3),  # rows of houses near the limit
    ([(90.0, 0.0), (-90.0, 0.0), (89.999, 100.0)], 120),
    ([(0.0, 180.0), (55.0, -180.0), (55.0, 179.999)], 150),
])
def test_places_equal_all_pairs(spark, centres, spread):
    rows = scattered(centres, 400, spread, random.Random(2))
    rows += [(1000, "a", None, 1.0, "x"), (1001, "a", 1.0, None, "x"), (1002, "c", 1.0, 1.0, None), (1003, "c", 1.0, 1.0, None)]
    found = places.label_places(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.id: r.first_visit_id for r in found} == plain_labels(rows)
    assert len(found) == len(rows) - 2


def test_stored_visits(spark, data_root):
    from wayline.plans.places import discover_places

    tables = os.path.join(data_root, "odd")
    visits = spark.read.parquet(f"{tables}/place_visits.parquet").select(*(c.split()[0] for c in COLUMNS.split(", ")))
    rows = [tuple(r) for r in visits.collect()]
    labels, by_id = plain_labels(rows), {r[0]: r for r in rows}
    found = {r.first_visit_id: r for r in discover_places(spark, tables).collect()}
    members = {}
    for visit, first in labels.items():
        members.setdefault(first, []).append(by_id[visit])
    assert set(found) == set(members)
    for first, mine in members.items():
        row, names = found[first], Counter(r[4] for r in mine if r[4] is not None)
        assert (row.subject_id, row.n_visits) == (mine[0][1], len(mine))
        assert math.isclose(row.centre_latitude, sum(r[2] for r in mine) / len(mine), abs_tol=1e-9)
        assert math.isclose(row.centre_longitude, sum(r[3] for r in mine) / len(mine), abs_tol=1e-9)
        assert row.place_name == min(names, key=lambda n: (-names[n], n), default=None)


def test_no_visits(spark):
    assert places.label_places(spark.createDataFrame([], COLUMNS)).collect() == []
