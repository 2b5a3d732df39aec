"""Column-level helpers: timestamp rules, UTC calendar fields, text and coordinates."""

from wayline.functions.text import (
    SEMANTIC_PREFIX,
    base_name,
    e7_to_degrees,
    is_semantic_member,
    normalize_confidence,
    source_file,
    truncate_place_name,
)
from wayline.functions.time import (
    WEEKDAY_ABBREVS_SUNDAY_FIRST,
    WEEKDAYS_MONDAY_FIRST,
    duration_minutes,
    label_period,
    parse_analysis_timestamp,
    parse_schedule_timestamp,
    utc_date,
    utc_hour,
    utc_instant,
    weekday_abbrev,
    weekday_index,
    weekday_name,
)

__all__ = [
    "SEMANTIC_PREFIX",
    "WEEKDAYS_MONDAY_FIRST",
    "WEEKDAY_ABBREVS_SUNDAY_FIRST",
    "base_name",
    "duration_minutes",
    "e7_to_degrees",
    "is_semantic_member",
    "label_period",
    "normalize_confidence",
    "parse_analysis_timestamp",
    "parse_schedule_timestamp",
    "source_file",
    "truncate_place_name",
    "utc_date",
    "utc_hour",
    "utc_instant",
    "weekday_abbrev",
    "weekday_index",
    "weekday_name",
]
