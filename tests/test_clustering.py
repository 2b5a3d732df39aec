"""k-means results are converged partitions; checked against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wayline.operators import clustering


def _check_converged(points, labels, k):
    """points: list of (x, y); labels: parallel cluster numbers 1..k."""
    clusters = {c: [p for p, l in zip(points, labels) if l == c] for c in range(1, k + 1)}
    assert all(clusters[c] for c in clusters), "empty cluster"
    centres = {c: (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps))
               for c, ps in clusters.items()}
    for p, l in zip(points, labels):
        own = (p[0] - centres[l][0]) ** 2 + (p[1] - centres[l][1]) ** 2
        best = min((p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for c in centres.values())
        assert own <= best + 1e-9
    return centres


def _blobs(seed, n_per, centres, spread):
    rnd = random.Random(seed)
    return [(cx + rnd.gauss(0, spread), cy + rnd.gauss(0, spread))
            for cx, cy in centres for _ in range(n_per)]


def test_planted_groups_recovered(spark):
    planted = [(-120.0, 30.0), (-20.0, 34.0), (10.0, -40.0), (80.0, 50.0), (150.0, 0.0)]
    pts = _blobs(1, 40, planted, 0.5)
    pts += pts[:30]  # repeated visits weigh more
    df = spark.createDataFrame([("s", x, y) for x, y in pts],
                               "subject_id string, longitude double, latitude double")
    assignment, small = clustering.fit_kmeans(df, ["subject_id"], k=5)
    assert small.count() == 0
    summary = sorted(clustering.cluster_summary(assignment, ["subject_id"]).collect(),
                     key=lambda r: r.cluster)
    assert [r.cluster for r in summary] == [1, 2, 3, 4, 5]
    assert sum(r.n_visits for r in summary) == len(pts)
    for r, (px, py) in zip(summary, sorted(planted)):
        assert abs(r.centre_longitude - px) < 1 and abs(r.centre_latitude - py) < 1
    lab = {(r.longitude, r.latitude): r.cluster for r in assignment.collect()}
    _check_converged(pts, [lab[p] for p in pts], 5)


def test_many_subjects_and_small_ones(spark):
    rnd = random.Random(3)
    rows = []
    for s in range(6):
        centres = [(rnd.uniform(-10, 10), rnd.uniform(-10, 10)) for _ in range(7)]
        rows += [(f"s{s}", x, y) for x, y in _blobs(s, 15, centres, 2.0)]
    rows += [("tiny", 1.0, 1.0), ("tiny", 2.0, 2.0), ("tiny", 1.0, 1.0), ("tiny", 3.0, 3.0)]
    df = spark.createDataFrame(rows, "subject_id string, longitude double, latitude double")
    assignment, small = clustering.fit_kmeans(df, ["subject_id"], k=5)
    assert [(r.subject_id, r.n_distinct_points) for r in small.collect()] == [("tiny", 3)]
    lab = {(r.subject_id, r.longitude, r.latitude): r.cluster for r in assignment.collect()}
    for s in range(6):
        pts = [(x, y) for sid, x, y in rows if sid == f"s{s}"]
        centres = _check_converged(pts, [lab[(f"s{s}", x, y)] for x, y in pts], 5)
        order = sorted(centres, key=lambda c: centres[c])
        assert order == [1, 2, 3, 4, 5]


def test_pooled_needs_five_distinct_points(spark, scratch):
    from wayline.plans.clusters import place_clustering_pooled
    df = spark.createDataFrame(
        [(i, "s", "x", 1.0 * (i % 3), 2.0, None, None, None, 80.0, "s", "f", i)
         for i in range(10)],
        "id long, place_name string, place_id string, latitude double, longitude double, "
        "address string, start_timestamp string, end_timestamp string, visit_confidence double, "
        "subject_id string, source_file string, entry_pos int")
    df.write.parquet(f"{scratch}/place_visits.parquet")
    with pytest.raises(ValueError):
        place_clustering_pooled(spark, scratch)


def test_broadcast_and_shuffled_state_agree(spark):
    """The size check only picks how centres meet points; clusters must not change."""
    rnd = random.Random(11)
    rows = []
    for s in range(4):
        centres = [(rnd.uniform(-50, 50), rnd.uniform(-50, 50)) for _ in range(6)]
        rows += [(f"s{s}", x, y) for x, y in _blobs(100 + s, 12, centres, 3.0)]
    rows += rows[:20]  # repeated visits
    df = spark.createDataFrame(rows, "subject_id string, longitude double, latitude double")
    results = []
    # Broadcast state; shuffled state; shuffled state with every history salted.
    for limit, per_task in ((64 << 20, 1_000_000), (0, 1_000_000), (0, 10)):
        assignment, _ = clustering.fit_kmeans(df, ["subject_id"], k=5,
                                              broadcast_limit_bytes=limit,
                                              points_per_task=per_task)
        results.append(sorted((r.subject_id, r.longitude, r.latitude, r.w, r.cluster)
                              for r in assignment.collect()))
    assert results[0] == results[1] == results[2]
    assert sum(r[3] for r in results[0]) == len(rows)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_registered_jobs_give_converged_partitions(spark, data_root, dataset):
    """Brute-force check of the per-person jobs on the stored visit table."""
    from wayline.plans.clusters import place_clustering, visit_cluster_labels

    tables = os.path.join(data_root, dataset)
    labels = visit_cluster_labels(spark, tables).collect()
    centres = {(r.subject_id, r.cluster): r for r in place_clustering(spark, tables).collect()}
    located = spark.read.parquet(f"{tables}/place_visits.parquet").filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL")
    per_subject = defaultdict(list)
    for r in labels:
        per_subject[r.subject_id].append(r)
    distinct = {r.subject_id: r.n for r in located.groupBy("subject_id").agg(
        F.count_distinct("longitude", "latitude").alias("n")).collect()}
    all_counts = {r.subject_id: r["count"] for r in located.groupBy("subject_id").count().collect()}
    assert set(per_subject) == {s for s, n in distinct.items() if n >= 5}
    for sid, rows in per_subject.items():
        assert len(rows) == all_counts[sid]
        pts = [(r.longitude, r.latitude) for r in rows]
        got = _check_converged(pts, [r.cluster for r in rows], 5)
        for c, (cx, cy) in got.items():
            summary = centres[(sid, c)]
            assert summary.n_visits == sum(1 for r in rows if r.cluster == c)
            assert abs(summary.centre_longitude - cx) < 1e-9
            assert abs(summary.centre_latitude - cy) < 1e-9


def test_pooled_job_converged_on_stored_table(spark, data_root):
    from wayline.plans.clusters import place_clustering_pooled

    tables = os.path.join(data_root, "odd")
    located = spark.read.parquet(f"{tables}/place_visits.parquet").filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL")
    pts = [(r.longitude, r.latitude) for r in located.select("longitude", "latitude").collect()]
    summary = {r.cluster: r for r in place_clustering_pooled(spark, tables).collect()}
    assert sorted(summary) == [1, 2, 3, 4, 5]
    assert sum(r.n_visits for r in summary.values()) == len(pts)
    # Re-derive the assignment from the centres by brute force; it must reproduce them.
    cents = {c: (r.centre_longitude, r.centre_latitude) for c, r in summary.items()}
    labels = [min(cents, key=lambda c: ((x - cents[c][0]) ** 2 + (y - cents[c][1]) ** 2, c))
              for x, y in pts]
    got = _check_converged(pts, labels, 5)
    for c, (cx, cy) in got.items():
        assert summary[c].n_visits == labels.count(c)
        assert abs(cx - cents[c][0]) < 1e-9 and abs(cy - cents[c][1]) < 1e-9


def test_unconverged_fit_raises(spark):
    points = spark.createDataFrame([("s", float(x), float(x * x % 7)) for x in range(60)],
                                   "subject_id string, longitude double, latitude double")
    with pytest.raises(RuntimeError, match="did not converge"):
        clustering.fit_kmeans(points, ["subject_id"], max_iter=1)
