"""Travel modes of trips that were stored without one, learned from the other trips.

Short trips are mostly walks and long ones mostly drives, so a trip gets the mode that most
trips of about its distance and speed have.  Where too few are that similar, the distance
alone decides, then the whole table.  A trip never counts as an example for itself, nor do its
repeated rows, so comparing known modes with inferred ones shows how far to trust the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.analysis import with_parsed_times
from wayline.operators.ids import written_copy
from wayline.operators.places import EARTH_RADIUS

LEAST_EXAMPLES = 10
LARGEST_STEP = 60


def straight_line_meters() -> Column:
    """Great-circle distance between the ends of a trip."""
    lat_a, lat_b = F.radians("start_latitude"), F.radians("end_latitude")
    lon = F.radians("end_longitude") - F.radians("start_longitude")
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(lon / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _step(value: Column) -> Column:
    """Number of the value's step, two for each doubling; -1 for values that make no sense."""
    step = F.least(F.floor(2 * F.log2(value + 1)), F.lit(LARGEST_STEP))
    return F.when((value >= 0) & ~F.isnan(value), step).otherwise(-1)


def _most_frequent_other(known: str, least: int) -> Column:
    """The most frequent mode in ``known`` without the trip's ``own``; NULL below ``least`` trips."""
    def without_own(mode: Column) -> Column:
        own = F.get(F.filter("own", lambda o: o["travel_mode"] == mode["travel_mode"]), F.lit(0))
        return F.struct((F.coalesce(own["n"], F.lit(0)) - mode["n"]).alias("minus_n"), mode["travel_mode"].alias("mode"))

    others = F.filter(F.transform(known, without_own), lambda mode: mode["minus_n"] < 0)
    total = F.aggregate(others, F.lit(0).cast("long"), lambda n, mode: n - mode["minus_n"])
    return F.when(total >= least, F.array_min(others)["mode"])


def infer_travel_modes(segments: DataFrame) -> DataFrame:
    """``segments`` with ``inferred_mode``, the mode that each trip most likely used.

    It doesn't depend on the row's own mode or on that of rows that differ from it in nothing
    but id and mode.  It is NULL only if no other trip has a mode.
    """
    columns = segments.columns
    meters = F.coalesce("distance_meters", straight_line_meters())
    hours = F.when(F.col("duration_minutes") > 0, F.col("duration_minutes") / 60)
    rows = with_parsed_times(segments).withColumns({
        "trip": F.struct(*(c for c in columns if c not in ("id", "travel_mode"))),
        "distance": _step(meters), "speed": _step(meters / 1000 / hours)})
    known = rows.where("travel_mode is not null")

    def modes_by(counts: DataFrame, by: list[str], name: str) -> DataFrame:
        return counts.groupBy(*by, "travel_mode").agg(F.sum("n").alias("n")).groupBy(*by).agg(
            F.collect_list(F.struct("travel_mode", "n")).alias(name))

    # At most LARGEST_STEP squared rows per mode.  Spark knows the size of a written table, so it
    # broadcasts what follows from it.
    counts = written_copy(known.groupBy("distance", "speed", "travel_mode").agg(F.count("*").alias("n")), "travel-modes")
    rows = rows.join(modes_by(known.withColumn("n", F.lit(1)), ["trip"], "own"), "trip", "left").join(
        modes_by(counts, ["distance", "speed"], "similar"), ["distance", "speed"], "left").join(
        modes_by(counts, ["distance"], "as_far"), "distance", "left").withColumn(
        "all_trips", modes_by(counts, [], "all_trips").scalar())
    best = F.coalesce(_most_frequent_other("similar", LEAST_EXAMPLES), _most_frequent_other("as_far", LEAST_EXAMPLES),
                      _most_frequent_other("all_trips", 1))
    return rows.select(*columns, best.alias("inferred_mode"))
