"""The typical week: the most likely place for every weekday and hour.

Schedule visits come from the staged raw documents, not from the stored visit table:
every element with a ``placeVisit`` key counts (also when it carries an
``activitySegment``), with no confidence or coordinate filter, as long as both of its
timestamps parse by the schedule rule.  A visit votes once, in the slot of its start.
Names are cut to ``name_length`` characters before counting, so long names sharing a
prefix pool their votes.

Everything below is derived from one small aggregate, the *slot place counts*: per
history, weekday, hour and place, the number of visits and where the first of them
was seen.  Raw visits are therefore reduced once, map-side, before any shuffle, and a
heavy history costs no more than its number of distinct (slot, place) pairs.

A slot takes its modal named place (ties to the smallest name by code point) when it
has named visits (``observed``), NULL when its visits are all unnamed (``unnamed``).
An empty slot takes the history's top named place at that hour over all weekdays
(``fallback``; ties to the place seen first in (base_name, entry_pos) order), or NULL
when that hour has none (``empty``).  Histories without visits get no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.text import truncate_place_name
from wayline.functions.time import (
    WEEKDAYS_MONDAY_FIRST,
    parse_schedule_timestamp,
    utc_day_number,
    utc_hour,
    utc_instant,
    weekday_index,
    weekday_name,
)

BY_SUBJECT = ("subject_id",)
SCHEDULE_START = "2019-01-01"
SCHEDULE_END = "2019-06-30"
NAME_LENGTH = 10


def place_name_text(name_variant: Column) -> Column:
    """The place name when it is a JSON string; NULL when absent, null or not a string."""
    return F.when(F.schema_of_variant(name_variant) == "STRING", name_variant.cast("string"))


def loadable_visits(entries: DataFrame, name_length: int | None = NAME_LENGTH) -> DataFrame:
    """placeVisit elements whose start and end both parse, at any date.

    Adds place, start_datetime and end_datetime; keeps the other columns.  Names stay whole
    without a ``name_length``.
    """
    pv = F.col("entry.placeVisit")
    name = place_name_text(pv["location"]["name"])
    return (
        entries.filter(pv.isNotNull())
        .withColumn("place", name if name_length is None else truncate_place_name(name, name_length))
        .withColumn("start_datetime", parse_schedule_timestamp(pv["duration"]["startTimestamp"]))
        .withColumn("end_datetime", parse_schedule_timestamp(pv["duration"]["endTimestamp"]))
        .filter(F.col("start_datetime").isNotNull() & F.col("end_datetime").isNotNull())
        .drop("entry")
    )


def in_range(start: str | None, end: str | None) -> Column:
    """Start between two instants, both included; a bare end date means its midnight.  None
    leaves that side open."""
    after = F.lit(True) if start is None else F.col("start_datetime") >= utc_instant(start)
    return after if end is None else after & (F.col("start_datetime") <= utc_instant(end))


def with_slot(visits: DataFrame) -> DataFrame:
    """Add day_of_week (English name) and hour of the UTC start."""
    return (
        visits.withColumn("day_of_week", weekday_name("start_datetime"))
        .withColumn("hour", utc_hour("start_datetime"))
    )


def schedule_visits(entries: DataFrame, start: str = SCHEDULE_START, end: str = SCHEDULE_END,
                    name_length: int = NAME_LENGTH) -> DataFrame:
    """Loadable visits starting in [start, end], with weekday, hour and cut name."""
    return with_slot(loadable_visits(entries, name_length).filter(in_range(start, end)))


def slot_place_counts(visits: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Per history, weekday, hour and place (NULL included): n and first sighting."""
    return visits.groupBy(*by, "day_of_week", "hour", "place").agg(
        F.count("*").alias("n"),
        F.min(F.struct("base_name", "entry_pos")).alias("first_seen"),
    )


def slot_modal_place(counts: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Per slot with visits: the most frequent named place and all visits counted."""
    named = F.col("place").isNotNull()
    best = F.min(F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("place"))))
    return (
        counts.groupBy(*by, "day_of_week", "hour")
        .agg(best.alias("_best"), F.sum("n").alias("n_visits"))
        .select(*by, "day_of_week", "hour", F.col("_best.place").alias("place"), "n_visits")
    )


def slot_confidence(counts: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Per slot with visits: its modal named place, that place's visits, all visits,
    and the share of the slot's visits that went to the chosen place."""
    named = F.col("place").isNotNull()
    best = F.min(F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("place"))))
    n_place = -F.col("_best.neg_n")
    return (
        counts.groupBy(*by, "day_of_week", "hour")
        .agg(best.alias("_best"), F.sum("n").alias("n_visits"))
        .select(*by, "day_of_week", "hour", F.col("_best.place").alias("place"),
                n_place.alias("n_place"), "n_visits",
                (n_place / F.col("n_visits")).alias("share"))
    )


def hourly_place_counts(counts: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Per history, hour and named place over all weekdays: n and first sighting."""
    return (
        counts.filter(F.col("place").isNotNull())
        .groupBy(*by, "hour", "place")
        .agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"))
    )


def rank_hourly_places(hourly: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Rank each hour's places from 1 by descending n, ties to the first seen."""
    w = Window.partitionBy(*by, "hour").orderBy(F.desc("n"), F.asc("first_seen"))
    return hourly.withColumn("rank", F.row_number().over(w).cast("int"))


def top_hourly_place(hourly: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Per history and hour, the rank-1 place and its count.

    Written as a min over (-n, first_seen, place) so it is a plain aggregate that
    reduces map-side, rather than a window.
    """
    key = F.struct((-F.col("n")).alias("neg_n"), F.col("first_seen"), F.col("place"), F.col("n"))
    return (
        hourly.groupBy(*by, "hour").agg(F.min(key).alias("_top"))
        .select(*by, "hour", F.col("_top.place").alias("place"), F.col("_top.n").alias("n"))
    )


def weekly_schedule(counts: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """168 rows per history: day_of_week, hour, place and fill_source.

    A linear chain of shrinking aggregates, with no joins, so the documents are
    parsed once: (hour, place) totals with per-weekday counts, then one row per
    hour with its top place and each weekday's modal place and visit count, then
    one row per history holding at most 24 hours, exploded into the 168 slots.
    """
    by = list(by)
    named = F.col("place").isNotNull()
    per_place = counts.groupBy(*by, "hour", "place").agg(
        F.sum("n").alias("n_hour"),
        F.min("first_seen").alias("first_seen"),
        *[F.sum(F.when(F.col("day_of_week") == d, F.col("n"))).alias(f"n_{i}")
          for i, d in enumerate(WEEKDAYS_MONDAY_FIRST)],
    )
    days = range(len(WEEKDAYS_MONDAY_FIRST))
    top = F.struct((-F.col("n_hour")).alias("neg_n"), F.col("first_seen"), F.col("place"))
    per_hour = per_place.groupBy(*by, "hour").agg(
        F.min(F.when(named, top)).alias("_top"),
        *[F.sum(f"n_{i}").alias(f"visits_{i}") for i in days],
        *[F.min(F.when(named & F.col(f"n_{i}").isNotNull(),
                       F.struct((-F.col(f"n_{i}")).alias("neg_n"), F.col("place"))))
          .alias(f"best_{i}") for i in days],
    )
    hour_info = F.struct(
        F.col("_top.place").alias("top_place"),
        F.array(*[F.col(f"visits_{i}") for i in days]).alias("visits"),
        F.array(*[F.col(f"best_{i}.place") for i in days]).alias("best"),
    )
    per_history = per_hour.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", hour_info))).alias("_hours"))
    slot = F.col("_slot")
    day_idx = (slot / 24).cast("int")
    info = F.try_element_at(F.col("_hours"), (slot % 24).cast("int"))
    n_visits = F.element_at(info["visits"], day_idx + 1)
    slot_place = F.element_at(info["best"], day_idx + 1)
    hour_place = info["top_place"]
    observed = n_visits.isNotNull()
    fill = (
        F.when(observed & slot_place.isNotNull(), "observed")
        .when(observed, "unnamed")
        .when(hour_place.isNotNull(), "fallback")
        .otherwise("empty")
    )
    day_names = F.array(*[F.lit(d) for d in WEEKDAYS_MONDAY_FIRST])
    return (
        per_history.select(*by, "_hours",
                           F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_slot"))
        .select(
            *by,
            F.element_at(day_names, day_idx + 1).alias("day_of_week"),
            (slot % 24).cast("int").alias("hour"),
            F.when(observed, slot_place).otherwise(hour_place).alias("place"),
            fill.alias("fill_source"),
        )
    )


def yearly_changes(visits: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Slots whose most frequent named place differs from that of the calendar year before.

    ``visits`` hold day_of_week, hour, place and start_datetime.  A slot without named visits in
    either of the two years has no row.
    """
    slot = [*by, "day_of_week", "hour"]
    year = F.year(F.date_from_unix_date(utc_day_number("start_datetime")))
    counts = visits.where("place is not null").groupBy(*slot, year.alias("year"), "place").agg(F.count("*").alias("n"))
    # A slot has one row per year from here on.
    modal = counts.groupBy(*slot, "year").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "place")).alias("now"))
    years = Window.partitionBy(*slot).orderBy("year")
    pairs = modal.withColumn("before", F.lag(F.struct("year", "now")).over(years))
    return pairs.where((F.col("before.year") == F.col("year") - 1) & (F.col("before.now.place") != F.col("now.place"))).select(
        *by, "year", "day_of_week", "hour", F.col("before.now.place").alias("place_before"),
        F.col("now.place").alias("place_after"), (-F.col("before.now.neg_n")).alias("n_before"),
        (-F.col("now.neg_n")).alias("n_after"))


def forecast_hits(schedule: DataFrame, counts: DataFrame, later: DataFrame) -> DataFrame:
    """How often later visits are where the schedule expects them, per subject and fill rule.

    ``counts`` are the slot place counts behind the schedule, ``later`` those of later visits.
    ``n_constant_hits`` is what the subject's most frequent place alone would hit.
    """
    usual = counts.where("place is not null").groupBy("subject_id", "place").agg(F.sum("n").alias("n"))
    usual = usual.groupBy("subject_id").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "place")).alias("top"))
    tests = later.where("place is not null").select(
        "subject_id", "day_of_week", "hour", F.col("place").alias("seen"), "n")
    compared = schedule.join(tests, ["subject_id", "day_of_week", "hour"], "left").join(usual, "subject_id", "left")
    n = F.coalesce("n", F.lit(0))

    def hits(place: str) -> Column:
        return F.sum(F.when(F.col("seen") == F.col(place), n).otherwise(0))

    return compared.groupBy("subject_id", "fill_source").agg(
        F.sum(n).alias("n_visits"), hits("place").alias("n_hits"), hits("top.place").alias("n_constant_hits"))


def pivot_schedule(schedule: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """24 rows per history, one column per weekday, Monday to Sunday."""
    return (
        schedule.groupBy(*by, "hour")
        .pivot("day_of_week", WEEKDAYS_MONDAY_FIRST)
        .agg(F.first("place"))
    )


def place_codes(schedule: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Attach place_code: the history's distinct places numbered from 0 in order of
    first appearance, Monday hour 0 through Sunday hour 23; NULL stays NULL.

    One aggregate per history collects its 168 slots (a fixed, small bound), so the
    codes come from array functions instead of a self-join.
    """
    by = list(by)
    slot_index = weekday_index("day_of_week") * 24 + F.col("hour")
    slots = schedule.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(slot_index.alias("i"), "day_of_week", "hour",
                                             "place"))).alias("_slots"))
    ordered = F.filter(F.array_distinct(F.transform("_slots", lambda x: x["place"])),
                       lambda p: p.isNotNull())
    exploded = slots.select(*by, ordered.alias("_places"), F.explode("_slots").alias("_s"))
    code = F.when(F.col("_s.place").isNotNull(),
                  (F.array_position("_places", F.col("_s.place")) - 1).cast("int"))
    return exploded.select(*by, F.col("_s.day_of_week").alias("day_of_week"),
                           F.col("_s.hour").alias("hour"), F.col("_s.place").alias("place"),
                           code.alias("place_code"))


def fill_counts(schedule: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Slots per fill rule; the four counts sum to 168."""
    src = F.col("fill_source")
    return schedule.groupBy(*by).agg(
        F.count_if(src == "observed").alias("n_observed"),
        F.count_if(src == "unnamed").alias("n_unnamed"),
        F.count_if(src == "fallback").alias("n_fallback"),
        F.count_if(src == "empty").alias("n_empty"),
    )


def load_audit(staged: DataFrame, loadable: DataFrame, start: str = SCHEDULE_START,
               end: str = SCHEDULE_END) -> DataFrame:
    """Per subject: staged documents, loadable visits at any date, and in range."""
    files = staged.groupBy("subject_id").agg(F.count("*").alias("n_files"))
    loaded = loadable.groupBy("subject_id").agg(
        F.count("*").alias("n_loaded"),
        F.count_if(in_range(start, end)).alias("n_in_range"),
    )
    return (
        files.join(loaded, "subject_id", "left")
        .select("subject_id", "n_files",
                F.coalesce("n_loaded", F.lit(0)).cast("long").alias("n_loaded"),
                F.coalesce("n_in_range", F.lit(0)).cast("long").alias("n_in_range"))
    )
