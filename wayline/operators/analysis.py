"""Analysis frames over the stored tables: located rows with parsed UTC times.

The profile and the before/after comparison use every stored row that has a start
point (trips) or both coordinates (visits), as stored: repeated rows and any
confidence count.  Timestamps follow the analysis rule, so bad strings become NULL
and stay in the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.time import (
    duration_minutes,
    label_period,
    parse_analysis_timestamp,
    utc_date,
    utc_hour,
    weekday_abbrev,
)

PANDEMIC_CUTOVER = "2020-03-01"


def located_segments(segments: DataFrame) -> DataFrame:
    """Trips with both start coordinates; the end point is not checked."""
    return segments.filter(
        F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull())


def located_visits(visits: DataFrame) -> DataFrame:
    """Visits with both coordinates; (0, 0) is a valid point."""
    return visits.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Add start_ts, end_ts and duration_minutes by the analysis rule."""
    return (
        df.withColumn("start_ts", parse_analysis_timestamp("start_timestamp"))
        .withColumn("end_ts", parse_analysis_timestamp("end_timestamp"))
        .withColumn("duration_minutes", duration_minutes("start_ts", "end_ts"))
    )


def with_calendar(df: DataFrame, cutover: str = PANDEMIC_CUTOVER) -> DataFrame:
    """Add start_date, period, day_of_week (Sun..Sat) and hour of the UTC start."""
    return (
        df.withColumn("start_date", utc_date("start_ts"))
        .withColumn("period", label_period("start_date", cutover))
        .withColumn("day_of_week", weekday_abbrev("start_ts"))
        .withColumn("hour", utc_hour("start_ts"))
    )


def segment_analysis_frame(segments: DataFrame, cutover: str = PANDEMIC_CUTOVER) -> DataFrame:
    """One row per located trip with parsed times, duration and calendar fields."""
    return with_calendar(with_parsed_times(located_segments(segments)), cutover)


def visit_analysis_frame(visits: DataFrame) -> DataFrame:
    """One row per located visit with parsed times and duration."""
    return with_parsed_times(located_visits(visits))
