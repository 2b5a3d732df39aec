"""Profile and before/after comparison jobs over the stored trip and visit tables.

All of them read the stored rows as they are (repeats and any confidence count),
keep located rows, parse timestamps by the analysis rule and aggregate per subject.
Only the columns a job needs are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.time import parse_analysis_timestamp, utc_date
from wayline.operators import analysis, modes, reports, stats
from wayline.sources.tables import read_segments, read_visits

BY = ["subject_id"]


def segment_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.segment_analysis_frame(read_segments(spark, tables_dir))


def visit_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.visit_analysis_frame(read_visits(spark, tables_dir))


def segment_analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located trips with parsed UTC times, duration, date, period, weekday and hour."""
    return segment_frame(spark, tables_dir).select(
        "id", "subject_id", "start_ts", "end_ts", "duration_minutes", "start_date",
        "period", "day_of_week", "hour")


def visit_analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located visits with parsed UTC times and duration."""
    return visit_frame(spark, tables_dir).select(
        "id", "subject_id", "place_name", "start_ts", "end_ts", "duration_minutes")


def segment_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-number summary of trip minutes per subject."""
    return stats.six_number_summary(segment_frame(spark, tables_dir), "duration_minutes", BY)


def segment_distance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-number summary of trip meters per subject."""
    seg = analysis.located_segments(read_segments(spark, tables_dir))
    return stats.six_number_summary(seg, "distance_meters", BY)


def visit_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-number summary of visit minutes per subject."""
    return stats.six_number_summary(visit_frame(spark, tables_dir), "duration_minutes", BY)


def mobility_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three summaries that open the profile, one row per subject and measure.

    The measures become rows of one narrow table first, so each stored table is scanned
    once and all measures are summed up together.
    """
    def measure(name: str, value: str) -> Column:
        return F.struct(F.lit(name).alias("measure"), F.col(value).cast("double").alias("value"))

    trips = segment_frame(spark, tables_dir).select(*BY, F.inline(F.array(
        measure("trip_minutes", "duration_minutes"), measure("trip_meters", "distance_meters"))))
    visits = visit_frame(spark, tables_dir).select(
        *BY, F.inline(F.array(measure("visit_minutes", "duration_minutes"))))
    return stats.six_number_summary(trips.unionByName(visits), "value", [*BY, "measure"])


def travel_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located trips per known travel mode."""
    seg = analysis.located_segments(read_segments(spark, tables_dir))
    return stats.travel_mode_counts(seg, BY)


def travel_mode_bar_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located trips per travel mode, unknown mode as its own group."""
    seg = analysis.located_segments(read_segments(spark, tables_dir))
    return stats.travel_mode_counts(seg, BY, include_unknown=True)


def infer_travel_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored trip with its known travel mode and the one inferred from other trips."""
    return modes.infer_travel_modes(read_segments(spark, tables_dir)).select(
        "id", "subject_id", "travel_mode", "inferred_mode")


def completed_travel_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located trips per travel mode; trips of unknown mode count for their inferred one."""
    trips = modes.infer_travel_modes(read_segments(spark, tables_dir))
    complete = trips.withColumn("travel_mode", F.coalesce("travel_mode", "inferred_mode"))
    return stats.travel_mode_counts(analysis.located_segments(complete), BY, include_unknown=True)


def distinct_place_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct place names among located visits, NULL counting once."""
    vis = analysis.located_visits(read_visits(spark, tables_dir))
    return stats.distinct_place_count(vis, BY)


def daily_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located trips per subject and UTC start date."""
    return stats.daily_counts(segment_frame(spark, tables_dir), BY)


def visit_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located visit with its name: the points of the visit map."""
    return analysis.located_visits(read_visits(spark, tables_dir)).select(
        "id", "subject_id", "longitude", "latitude", "place_name")


def period_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located trips per subject, period and UTC start date."""
    return stats.period_daily_counts(segment_frame(spark, tables_dir), BY)


def period_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median trip distance per subject and period."""
    return stats.period_distance_stats(segment_frame(spark, tables_dir), BY)


def period_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per subject, period and known mode, groups of six or more."""
    return stats.period_mode_counts(segment_frame(spark, tables_dir), BY)


def activity_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per subject, period, weekday and hour of start."""
    return stats.activity_density(segment_frame(spark, tables_dir), BY)


def pandemic_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, active days and distance statistics per subject and period."""
    return stats.pandemic_comparison(segment_frame(spark, tables_dir), BY)


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of trip minutes per subject."""
    return stats.approx_quantiles(segment_frame(spark, tables_dir), "duration_minutes", BY)


def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and approximate distinct place IDs per subject."""
    return stats.approx_distinct_places(read_visits(spark, tables_dir), BY)


def subject_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, how long and how densely the located trips and visits cover time:
    first and last date of each, the days with any, and the months with either.

    Flags histories too short or too sparse for a weekly schedule or a before/after
    comparison.
    """
    seg = segment_frame(spark, tables_dir)
    vis = visit_frame(spark, tables_dir).withColumn("start_date", utc_date("start_ts"))
    return stats.activity_span(seg, vis, BY)


def distinct_trip_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start dates of located trips; those that were stored several times count once."""
    trips = reports.dedupe_rows(analysis.located_segments(read_segments(spark, tables_dir)))
    return trips.select("subject_id", utc_date(parse_analysis_timestamp("start_timestamp")).alias("start_date"))


def pandemic_population_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How daily trips changed across all people in each month from March 2020, relative to each
    person's own level before."""
    return stats.monthly_rate_change(distinct_trip_dates(spark, tables_dir), analysis.PANDEMIC_CUTOVER)


def mobility_change_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date on which each person's daily trips changed most, and how clear the change is."""
    return stats.change_dates(distinct_trip_dates(spark, tables_dir))
