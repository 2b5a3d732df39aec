"""Trips and visits read together: where a day's time goes, and which places trips join.

Both jobs take the elements of timeline documents.  An element spans its start to its end,
read by the analysis rule of ``wayline.functions.time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.text import normalize_confidence
from wayline.functions.time import (
    MICROS_PER_DAY,
    duration_minutes,
    label_period,
    parse_analysis_timestamp,
    utc_day_number,
)
from wayline.operators.analysis import PANDEMIC_CUTOVER
from wayline.operators.stats import describe_values
from wayline.sources.documents import entry_kind

HOME_TYPE = "TYPE_HOME"
MAX_GAP_MINUTES = 60


def timed_entries(entries: DataFrame) -> DataFrame:
    """Segments and visits with ``kind``, ``start_ts`` and ``end_ts``, if both parse."""
    segment, visit = F.col("entry.activitySegment.duration"), F.col("entry.placeVisit.duration")
    kind = entry_kind(F.col("entry"))

    def time(name: str) -> Column:
        return parse_analysis_timestamp(F.when(F.col("kind") == "segment", segment[name]).otherwise(visit[name]))

    return entries.withColumn("kind", kind).where("kind != 'other'").withColumn(
        "start_ts", time("startTimestamp")).withColumn("end_ts", time("endTimestamp")).where(
        "start_ts is not null and end_ts is not null")


# --- time budget ---------------------------------------------------------------------

def activity_spans(entries: DataFrame) -> DataFrame:
    """``subject_id, activity, start_ts, end_ts`` of elements that end after they start;
    activity is home, elsewhere or travel."""
    at_home = F.col("entry.placeVisit.location.semanticType") == HOME_TYPE
    activity = F.when(F.col("kind") == "segment", "travel").when(at_home, "home").otherwise("elsewhere")
    return timed_entries(entries).where("end_ts > start_ts").select(
        "subject_id", activity.alias("activity"), "start_ts", "end_ts")


def daily_time_budget(spans: DataFrame) -> DataFrame:
    """Minutes per subject and UTC date at home, elsewhere and travelling.

    Time covered several times counts once: home before elsewhere before travel.  Every span
    is cut at midnight and becomes two events, one that opens and one that closes its
    activity.  Between two events of a day the open activities don't change.
    """
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    last_micro = F.timestamp_micros(end - 1)
    days = spans.select("subject_id", "activity", start.alias("start"), end.alias("end"), F.explode(
        F.sequence(utc_day_number("start_ts"), utc_day_number(last_micro))).alias("day"))
    midnight = F.col("day").cast("long") * MICROS_PER_DAY
    events = days.select("subject_id", "day", "activity", F.explode(F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", midnight + MICROS_PER_DAY).alias("at"), F.lit(-1).alias("change")))).alias("e"))
    kinds = ["home", "elsewhere", "travel"]
    changes = events.groupBy("subject_id", "day", "e.at").agg(*(
        F.sum(F.when(F.col("activity") == kind, F.col("e.change")).otherwise(0)).alias(kind) for kind in kinds))
    in_day = Window.partitionBy("subject_id", "day").orderBy("at")
    steps = changes.select(
        "subject_id", "day", ((F.lead("at").over(in_day) - F.col("at")) / 60_000_000.0).alias("minutes"),
        *((F.sum(kind).over(in_day) > 0).alias(kind) for kind in kinds))
    home, elsewhere, travel = (F.col(kind) for kind in kinds)

    def total(covered: Column) -> Column:
        return F.coalesce(F.sum(F.when(covered, F.col("minutes"))), F.lit(0.0))

    return steps.groupBy("subject_id", F.date_from_unix_date("day").alias("date")).agg(
        total(home).alias("home_minutes"), total(~home & elsewhere).alias("elsewhere_minutes"),
        total(~home & ~elsewhere & travel).alias("travel_minutes"))


def period_time_use(budget: DataFrame, cutover: str = PANDEMIC_CUTOVER) -> DataFrame:
    """Days and shares of recorded time per subject and period."""
    totals = budget.groupBy("subject_id", label_period("date", cutover).alias("period")).agg(
        F.count("*").alias("n_days"), *(F.sum(f"{kind}_minutes").alias(kind) for kind in ("home", "elsewhere", "travel")))
    recorded = F.col("home") + F.col("elsewhere") + F.col("travel")
    return totals.select("subject_id", "period", "n_days", *(
        (F.col(kind) / recorded).alias(f"{kind}_share") for kind in ("home", "elsewhere", "travel")))


# --- trips between places ------------------------------------------------------------

def trips_and_visits(entries: DataFrame) -> DataFrame:
    """Timed elements with ``place_id`` (NULL for trips), without trips of low confidence."""
    low = (F.col("kind") == "segment") & (normalize_confidence(F.col("entry.activitySegment.confidence")) == "LOW")
    return timed_entries(entries).where(~low).select(
        "subject_id", "kind", "start_ts", "end_ts", "base_name", "entry_pos",
        F.col("entry.placeVisit.location.placeId").alias("place_id"))


def with_neighbour_visits(moves: DataFrame) -> DataFrame:
    """Trips with ``before``, the subject's last visit that starts no later, and ``after``, the
    first one that starts later.

    Trips and visits are put in order together, month by month, so that a long history is
    spread over tasks.  Each month also gets the last visit of the months before it and the
    first one of those after it.  Of visits with equal starts the first by base name and
    position counts.
    """
    month = F.date_format(F.date_from_unix_date(utc_day_number("start_ts")), "yyyy-MM").alias("month")
    visits = moves.where("kind = 'visit'").groupBy("subject_id", "start_ts").agg(
        F.min_by(F.struct("start_ts", "end_ts", "place_id"), F.struct("base_name", "entry_pos")).alias("visit"))
    trips = moves.where("kind = 'segment'").select("subject_id", "start_ts", "end_ts", month)
    visits = visits.select("subject_id", "start_ts", "visit", month)

    empty, late, early = F.lit(None), F.lit("9999-12-31").cast("timestamp"), F.lit("0001-01-01").cast("timestamp")
    months = visits.groupBy("subject_id", "month").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    months = months.unionByName(trips.select("subject_id", "month").distinct(), allowMissingColumns=True).groupBy(
        "subject_id", "month").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_month = Window.partitionBy("subject_id").orderBy("month")
    from_end = Window.partitionBy("subject_id").orderBy(F.desc("month"))
    # A running minimum or maximum ignores months without visits.
    others = months.select(
        "subject_id", "month", F.max("last").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("first").over(from_end.rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    borders = others.select("subject_id", early.alias("start_ts"), F.col("earlier").alias("visit"), "month").unionByName(
        others.select("subject_id", late.alias("start_ts"), F.col("later").alias("visit"), "month"))

    ordered = visits.unionByName(borders).withColumn("end_ts", empty.cast("timestamp")).withColumn(
        "trip", F.lit(0)).unionByName(trips.withColumn("visit", empty).withColumn("trip", F.lit(1)))
    forward = Window.partitionBy("subject_id", "month").orderBy("start_ts", "trip")
    back = Window.partitionBy("subject_id", "month").orderBy(F.desc("start_ts"), F.desc("trip"))
    return ordered.withColumn("before", F.max("visit").over(forward.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "after", F.min("visit").over(back.rowsBetween(Window.unboundedPreceding, 0))).where("trip = 1").select(
        "subject_id", "start_ts", "end_ts", "before", "after")


def place_links(trips: DataFrame, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """Trips with the place they leave and the one they reach.  A visit counts if at most
    ``max_gap`` minutes lie between it and the trip."""
    left = duration_minutes("before.end_ts", "start_ts") <= max_gap
    reached = duration_minutes("end_ts", "after.start_ts") <= max_gap
    return trips.select(
        "subject_id", F.when(left, F.col("before.place_id")).alias("from_place_id"),
        F.when(reached, F.col("after.place_id")).alias("to_place_id"),
        duration_minutes("start_ts", "end_ts").alias("minutes"))


def trips_between_places(links: DataFrame) -> DataFrame:
    """Number of trips and their exact median minutes per subject and pair of places."""
    by = ["subject_id", "from_place_id", "to_place_id"]
    return describe_values(links, "minutes", by, [0.5]).select(
        *by, F.col("_n").alias("n_trips"), F.col("_q")[0].alias("median_minutes"))
