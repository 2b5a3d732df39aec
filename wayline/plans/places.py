"""Places behind the stored visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import contacts, occupancy, places
from wayline.operators.analysis import with_parsed_times
from wayline.sources.tables import read_visits


def discover_places(spark: SparkSession, tables_dir: str,
                    distance: float = places.PLACE_DISTANCE) -> DataFrame:
    """Every person's places: groups of visits joined by steps of at most ``distance`` metres."""
    visits = read_visits(spark, tables_dir)
    return places.describe_places(visits, places.label_places(visits, distance))


def visit_places(spark: SparkSession, tables_dir: str,
                 distance: float = places.PLACE_DISTANCE) -> DataFrame:
    """The place of every located visit, named by the smallest visit id in it."""
    return places.label_places(read_visits(spark, tables_dir), distance)


def place_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most people present at the same time at every place, and when that first happened."""
    return occupancy.peak_occupancy(with_parsed_times(read_visits(spark, tables_dir)))


def monthly_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many others a person met at shared places in each month."""
    return contacts.monthly_contacts(with_parsed_times(read_visits(spark, tables_dir)))
