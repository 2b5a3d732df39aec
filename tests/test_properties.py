"""Properties that hold on any tables: equal totals across reports, per-person
results equal to a pooled run on that person alone, and plan shapes."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.test_reference_sql import JOBS
from wayline.operators import schedule as ops
from wayline.plans import clusters, profile
from wayline.plans import schedule as schedule_jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_period_and_density_totals_agree(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)

    def totals(df, col):
        return {r.subject_id: r.total for r in df.groupBy("subject_id").agg(
            F.sum(col).alias("total")).collect()}

    daily = totals(profile.daily_activity_counts(spark, tables), "count")
    assert daily == totals(profile.period_daily_counts(spark, tables), "count")
    assert daily == totals(profile.activity_density(spark, tables), "activity_count")
    located = spark.read.parquet(f"{tables}/activity_segments.parquet").filter(
        "start_latitude IS NOT NULL AND start_longitude IS NOT NULL")
    assert daily == {r.subject_id: r["count"]
                     for r in located.groupBy("subject_id").count().collect()}


def test_per_person_schedule_equals_pooled_run_alone(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    visits = schedule_jobs.schedule_visits_frame(spark, tables).cache()
    per_person = ops.weekly_schedule(ops.slot_place_counts(visits))
    subjects = [r.subject_id for r in visits.select("subject_id").distinct()
                .orderBy("subject_id").limit(3).collect()]
    assert subjects
    for sid in subjects:
        alone = visits.filter(F.col("subject_id") == sid)
        pooled = ops.weekly_schedule(ops.slot_place_counts(alone, by=[]), by=[])
        want = sorted(tuple(r) for r in pooled.collect())
        got = sorted(tuple(r)[1:] for r in per_person.filter(F.col("subject_id") == sid).collect())
        assert len(want) == 168
        assert got == want
    visits.unpersist()


# Python evaluation nodes; only the archive scan (not a job here) may use them.
_PYTHON_NODES = re.compile(
    r"BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|"
    r"FlatMapCoGroupsInPandas|PythonUDF")
# A physical window printed with only its expressions and an ordering (an empty
# partition list is not printed): all of its input goes to one task.
_UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\) AS [^\],]*\], \[[^\]]*\b(ASC|DESC)\b[^\]]*\]\s*$")


def test_unpartitioned_window_pattern(spark):
    df = spark.range(10).selectExpr("id", "id % 2 AS g")

    def windows(frame):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        return [bool(_UNPARTITIONED_WINDOW.search(line))
                for line in plan.splitlines() if "Window [" in line]

    assert windows(df.withColumn("r", F.row_number().over(Window.orderBy("id")))) == [True]
    assert windows(df.withColumn(
        "r", F.row_number().over(Window.partitionBy("g").orderBy("id")))) == [False]


@pytest.mark.parametrize("name", sorted(JOBS) + ["place_clustering", "visit_cluster_labels",
                                                "place_clustering_pooled"])
def test_plans_stay_in_the_jvm_and_partitioned(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    job = JOBS.get(name) or getattr(clusters, name)
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert not _PYTHON_NODES.search(plan), name
    for line in plan.splitlines():
        if _UNPARTITIONED_WINDOW.search(line):
            # Allowed only over the per-partition row counts of id assignment,
            # a table with one row per shuffle partition.
            assert "_part_rows" in line, f"{name}: {line.strip()}"
