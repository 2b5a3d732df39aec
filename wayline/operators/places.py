"""Places found in visit coordinates, without names or place ids.

Two visits of a person belong to one place if a chain of visits, each at most 100 m from the
next, joins them.  Comparing all visits would fail at a home with thousands of them, so a
grid decides most cases:

1. Coordinates become points on the sphere in three dimensions.  A grid in space needs no
   special cases at the poles or at the 180th meridian.
2. Cells are so small that all visits in one belong together.  Only pairs of cells near each
   other remain to be decided.
3. A pair is linked if two of its visits are near enough.  Smaller and smaller cells stand
   for the visits: one visit of each cell tells whether the cells are near enough, too far
   apart, or have to be looked at more closely.  Only the last ones go on, and only for pairs
   that aren't linked yet.  A cell holds a bounded number of smaller ones, so the work grows
   with the number of visits, not with its square.
4. Connected cells are places.
"""

from __future__ import annotations

from math import sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.components import connected_components
from wayline.operators.ids import written_copy

EARTH_RADIUS = 6_371_000.0
PLACE_DISTANCE = 100.0
FINER = 8  # cells per side of the next larger cell
STEPS = 3  # the last one compares single coordinates
AXES = ("x", "y", "z")


def _cell(side: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / side).alias(axis) for axis in AXES))


def sphere_points(visits: DataFrame) -> DataFrame:
    """``subject_id, id`` and the position in metres from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return visits.select(
        "subject_id", "id", (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z"))


def neighbour_cells(cells: DataFrame, side: float) -> DataFrame:
    """``subject_id, a, b``: pairs of cells that may hold points within two sides."""
    near = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    offsets = F.array(*(F.struct(*(F.lit(step).alias(axis) for step, axis in zip(offset, AXES, strict=True)))
                        for offset in near))
    other = cells.select("subject_id", F.col("cell").alias("a"), F.explode(offsets).alias("o")).select(
        "subject_id", "a", F.struct(*((F.col(f"a.{x}") + F.col(f"o.{x}")).alias(x) for x in AXES)).alias("b"))
    # Cells that the surface of the earth doesn't touch are empty.
    centre = F.sqrt(sum((((F.col(f"b.{x}") + 0.5) * side) ** 2 for x in AXES), F.lit(0.0)))
    other = other.where(F.abs(centre - EARTH_RADIUS) <= side)
    return other.join(cells.select("subject_id", F.col("cell").alias("b")), ["subject_id", "b"])


def near_cells(points: DataFrame, distance: float) -> DataFrame:
    """``subject_id, a, b``: the pairs of cells with two points at most ``distance`` apart.

    ``points`` holds one row per subject and coordinate, with its ``cell``.
    """
    chord = 2 * EARTH_RADIUS * sin(distance / (2 * EARTH_RADIUS))
    side, position = distance / sqrt(3) * (1 - 1e-9), F.struct(*AXES)
    pairs = neighbour_cells(points.select("subject_id", "cell").distinct(), side)
    pairs = pairs.select("subject_id", "a", "b", F.col("a").alias("in_a"), F.col("b").alias("in_b"))
    parent, found = F.col("cell"), None
    for step in range(1, STEPS + 1):
        last = step == STEPS
        inner = _cell(side / FINER ** step)
        # One point stands for each smaller cell; in the end every point for itself.
        parts = points.select("subject_id", parent.alias("outer"), (position if last else inner).alias("inner"),
                              position.alias("at")).groupBy("subject_id", "outer", "inner").agg(F.min("at").alias("at"))
        parent = inner
        first, second = (parts.select("subject_id", F.col("outer").alias(f"in_{name}"),
                                      F.col("inner").alias(f"next_{name}"), F.col("at").alias(f"at_{name}"))
                         for name in "ab")
        apart = F.sqrt(sum(((F.col(f"at_a.{x}") - F.col(f"at_b.{x}")) ** 2 for x in AXES), F.lit(0.0)))
        slack = 0 if last else 2 * sqrt(3) * side / FINER ** step
        looked = pairs.join(first, ["subject_id", "in_a"]).join(second, ["subject_id", "in_b"]).withColumn(
            "apart", apart).where(F.col("apart") <= chord + slack)
        looked = looked.select("subject_id", "a", "b", F.col("next_a").alias("in_a"), F.col("next_b").alias("in_b"),
                               (F.col("apart") <= chord).alias("near"))
        if not last:
            looked = written_copy(looked, "cells")
        linked = looked.where("near").select("subject_id", "a", "b").distinct()
        found = linked if found is None else found.unionByName(linked)
        pairs = looked.where("not near").drop("near").join(linked, ["subject_id", "a", "b"], "left_anti")
    return found


def label_places(visits: DataFrame, distance: float = PLACE_DISTANCE) -> DataFrame:
    """``id, first_visit_id`` for every located visit: the smallest id in its place.

    Ids are unique, and visits of different subjects never share a place.
    """
    located = visits.where("latitude is not null and longitude is not null")
    side = distance / sqrt(3) * (1 - 1e-9)
    points = written_copy(sphere_points(located).withColumn("cell", _cell(side)), "points")
    cells = points.groupBy("subject_id", "cell").agg(F.min("id").alias("first_id"))
    links = near_cells(points.drop("id").distinct(), distance)
    for name in "ab":
        links = links.join(cells.select("subject_id", F.col("cell").alias(name), F.col("first_id").alias(f"id_{name}")),
                           ["subject_id", name])
    places = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    of_cell = cells.join(places, F.col("first_id") == F.col("node"), "left").select(
        "subject_id", "cell", F.coalesce("component", "first_id").alias("first_visit_id"))
    return points.join(of_cell, ["subject_id", "cell"]).select("id", "first_visit_id")


def describe_places(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per place: visits, mean coordinates and the most frequent name."""
    per_name = visits.join(labels, "id").groupBy("subject_id", "first_visit_id", "place_name").agg(
        F.count("*").alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
    best = F.min(F.when(F.col("place_name").isNotNull(), F.struct((-F.col("n")).alias("n"), "place_name")))
    return per_name.groupBy("subject_id", "first_visit_id").agg(
        F.sum("n").alias("n_visits"), (F.sum("lat") / F.sum("n")).alias("centre_latitude"),
        (F.sum("lon") / F.sum("n")).alias("centre_longitude"), best.alias("best"),
    ).withColumn("place_name", F.col("best.place_name")).drop("best")
