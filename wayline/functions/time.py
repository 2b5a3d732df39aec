"""Timestamp parsing and UTC calendar fields.

Exports mix several timestamp spellings (``...T08:15:30.123Z``, ``...T08:15:30Z``,
local time with ``+hh:mm``, a space instead of ``T``, bare dates, empty strings and
plain junk).  Two parsing rules are in use:

* the *analysis* rule, used on the stored tables: strip one trailing ``Z``, then
  accept only ``YYYY-MM-DD[T ]hh:mm:ss[.fff][+hh:mm]``; a bare date is rejected;
* the *schedule* rule, used on raw documents: an ISO-8601 date, optionally
  followed by a time with optional fraction and ``Z`` or an offset; a bare date is
  midnight UTC.

Both turn a naive time into UTC and convert offsets.  Every calendar field below is
computed from the epoch, so weekday, hour and date are UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# English weekday names, Monday first (the schedule's calendar order).
WEEKDAYS_MONDAY_FIRST = [
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday",
]
# English weekday abbreviations, Sunday first (the activity heatmap's order).
WEEKDAY_ABBREVS_SUNDAY_FIRST = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

_ANALYSIS_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$"
_SCHEDULE_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
)
_HAS_OFFSET = r"[+-]\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_analysis_timestamp(c: Column | str) -> Column:
    """Parse a stored timestamp string by the analysis rule; NULL when it fails."""
    s = F.regexp_replace(_col(c), "Z$", "")
    zoned = F.when(s.rlike(_HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_ANALYSIS_SHAPE), zoned.try_cast("timestamp"))


def parse_schedule_timestamp(c: Column | str) -> Column:
    """Parse a raw document timestamp by the schedule rule; NULL when it fails."""
    s = _col(c)
    zoned = (
        F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(s.endswith("Z") | s.rlike(_HAS_OFFSET), s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(_SCHEDULE_SHAPE), zoned.try_cast("timestamp"))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end; negative spans are kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of an instant."""
    m = F.unix_micros(_col(ts))
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    m = F.unix_micros(_col(ts))
    return (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def _weekday_index_sunday_first(ts: Column | str) -> Column:
    # 1970-01-01 was a Thursday, index 4 when Sunday is 0.
    return F.pmod(utc_day_number(ts) + F.lit(4), F.lit(7))


def weekday_name(ts: Column | str) -> Column:
    """English weekday name (``Monday`` ... ``Sunday``) of the UTC start."""
    idx_monday_first = F.pmod(_weekday_index_sunday_first(ts) + F.lit(6), F.lit(7))
    names = F.array(*[F.lit(d) for d in WEEKDAYS_MONDAY_FIRST])
    return F.when(_col(ts).isNotNull(), F.element_at(names, (idx_monday_first + 1).cast("int")))


def weekday_abbrev(ts: Column | str) -> Column:
    """English weekday abbreviation (``Sun`` ... ``Sat``) of the UTC start."""
    names = F.array(*[F.lit(d) for d in WEEKDAY_ABBREVS_SUNDAY_FIRST])
    return F.when(_col(ts).isNotNull(),
                  F.element_at(names, (_weekday_index_sunday_first(ts) + 1).cast("int")))


def weekday_index(day_name: Column | str) -> Column:
    """0-based Monday-first position of an English weekday name."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS_MONDAY_FIRST])
    return (F.array_position(names, _col(day_name)) - 1).cast("int")


def label_period(
    day: Column | str,
    cutover: str = "2020-03-01",
    labels: tuple[str, str] = ("Pre-Pandemic", "Pandemic"),
) -> Column:
    """``labels[0]`` before the cutover date, ``labels[1]`` from it on; NULL stays NULL."""
    d = _col(day)
    cut = F.lit(cutover).cast("date")
    return F.when(d < cut, F.lit(labels[0])).when(d >= cut, F.lit(labels[1]))


def utc_instant(text: str) -> Column:
    """A literal instant given as ISO-8601 text, read as UTC when it has no zone."""
    return parse_schedule_timestamp(F.lit(text))
