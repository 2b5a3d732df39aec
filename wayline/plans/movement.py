"""Jobs that read trips and visits of the current documents together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import movement
from wayline.operators.ids import written_copy
from wayline.plans.schedule import staged_entries


def daily_time_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that every person spends at home, at other places and travelling, by UTC date."""
    return movement.daily_time_budget(movement.activity_spans(staged_entries(spark, tables_dir, segments=True)))


def pandemic_time_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the recorded time splits before and from 2020-03-01.  Gaps in a history don't count."""
    return movement.period_time_use(daily_time_budget(spark, tables_dir))


def trips_between_places(spark: SparkSession, tables_dir: str,
                         max_gap: int = movement.MAX_GAP_MINUTES) -> DataFrame:
    """How often and how long every person travels from one place to another."""
    # Written once: trips, visits and medians would each parse the documents again.
    moves = written_copy(movement.trips_and_visits(staged_entries(spark, tables_dir, segments=True)), "moves")
    trips = movement.with_neighbour_visits(moves)
    return movement.trips_between_places(written_copy(movement.place_links(trips, max_gap), "trips"))
