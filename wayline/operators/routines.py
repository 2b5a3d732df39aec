"""Routines: runs of places that a person visits one after another on many days.

Runs grow by one place at a time.  A run can only be frequent if both runs that are one place
shorter are, so every step reads only the places on a day where the last step found frequent
runs, and ends when there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.time import utc_date
from wayline.operators.ids import written_copy

SHORTEST = 3
MORE_THAN_DAYS = 5


def daily_places(visits: DataFrame) -> DataFrame:
    """``subject_id, date, at, route``: the named places of a day in order, equal neighbours
    merged.  ``at`` counts from 1; ``route`` holds the one place."""
    named = visits.where("place is not null").select(
        "subject_id", utc_date("start_datetime").alias("date"), F.replace("place", F.lit(">"), F.lit("")).alias("place"),
        "start_datetime", "base_name", "entry_pos")
    day = Window.partitionBy("subject_id", "date").orderBy("start_datetime", "base_name", "entry_pos")
    moved = named.withColumn("last", F.lag("place").over(day)).where("last is null or last != place")
    return moved.select("subject_id", "date", F.row_number().over(day).alias("at"), F.array("place").alias("route"))


def frequent_runs(places: DataFrame, more_than: int = MORE_THAN_DAYS) -> DataFrame:
    """``subject_id, route, n_places, n_days`` for runs on more than ``more_than`` days.

    A run is left out if a longer one that contains it occurs on as many days; it is enough to
    look at runs with one more place.
    """
    by, day = ["subject_id", "route"], Window.partitionBy("subject_id", "date").orderBy("at")
    runs, length, shorter, found = places, 1, None, []
    while True:
        days = runs.groupBy(*by).agg(F.count_distinct("date").alias("n_days")).where(F.col("n_days") > more_than)
        runs = written_copy(runs.join(days, by), "runs")
        frequent = runs.select(*by, "n_days").distinct()
        if shorter is not None and length > SHORTEST:
            parts = frequent.select("subject_id", "n_days", F.explode(F.array(
                F.slice("route", 1, length - 1), F.slice("route", 2, length - 1))).alias("route"))
            found.append(shorter.join(parts, [*by, "n_days"], "left_anti"))
        if length >= SHORTEST and runs.isEmpty():
            break
        shorter, length = frequent, length + 1
        following = F.lead(F.struct("at", "route")).over(day)
        runs = runs.drop("n_days").withColumn("next", following).where(F.col("next.at") == F.col("at") + 1).select(
            "subject_id", "date", "at", F.array_append("route", F.element_at("next.route", -1)).alias("route"))
    result = found[0] if found else frequent
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("subject_id", F.array_join("route", " > ").alias("route"),
                         F.size("route").alias("n_places"), "n_days")
