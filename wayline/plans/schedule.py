"""Weekly schedule jobs: from staged raw documents to the typical week.

The schedule reads the current copy of each document (see ``stage_latest_documents``)
and never the stored visit table.  Documents are parsed where they lie; only the
small staging keys and the projected visit rows are shuffled.

Every job that reads visits accepts ``start`` and ``end``, the range of visit starts to use
(both included), and ``name_length``, how many characters tell places apart.  None stands for
an open range or whole names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import routines
from wayline.operators import schedule as ops
from wayline.operators.ids import written_copy
from wayline.plans.documents import semantic_members
from wayline.sources.documents import explode_entries, parse_documents, timeline_schema
from wayline.sources.members import stage_latest_documents
from wayline.sources.tables import read_members

# Period ranges of the before/after schedule, bounds included.
PERIOD_RANGES = [
    ("Pre-Pandemic", "2019-03-01T00:00:00Z", "2020-02-29T00:00:00Z"),
    ("Pandemic", "2020-03-01T00:00:00Z", "2021-02-28T00:00:00Z"),
]


def staged_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_latest_documents(read_members(spark, tables_dir))


def staged_entries(spark: SparkSession, tables_dir: str, segments: bool = False) -> DataFrame:
    """Elements of the staged documents that parse as ok.  The content of their segments is
    only read if ``segments`` is set."""
    schema = timeline_schema(segments=segments, visits=True)
    parsed = parse_documents(semantic_members(spark, tables_dir), schema=schema)
    entries = explode_entries(parsed, ["member_id", "subject_id", "base_name"])
    current = staged_keys(spark, tables_dir).select("member_id")
    return entries.join(current, "member_id", "left_semi")


def loadable_visits(spark: SparkSession, tables_dir: str,
                    name_length: int | None = ops.NAME_LENGTH) -> DataFrame:
    return ops.loadable_visits(staged_entries(spark, tables_dir), name_length)


def schedule_visits_frame(spark: SparkSession, tables_dir: str,
                          start: str | None = ops.SCHEDULE_START,
                          end: str | None = ops.SCHEDULE_END,
                          name_length: int | None = ops.NAME_LENGTH) -> DataFrame:
    visits = loadable_visits(spark, tables_dir, name_length)
    return ops.with_slot(visits.filter(ops.in_range(start, end)))


def schedule_visits(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Visits of the schedule range with UTC weekday, hour and 10-character name."""
    return schedule_visits_frame(spark, tables_dir, **options).select(
        "subject_id", "member_id", "entry_pos", "place", "start_datetime",
        "end_datetime", "day_of_week", "hour")


def slot_place_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return ops.slot_place_counts(schedule_visits_frame(spark, tables_dir, **options))


def hourly_place_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Named visits per subject, hour and place, with the first sighting."""
    hourly = ops.hourly_place_counts(slot_place_counts(spark, tables_dir, **options))
    return hourly.select(
        "subject_id", "hour", "place", "n",
        F.col("first_seen.base_name").alias("first_base_name"),
        F.col("first_seen.entry_pos").alias("first_entry_pos"))


def slot_modal_place(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Most frequent named place per subject, weekday and hour."""
    return ops.slot_modal_place(slot_place_counts(spark, tables_dir, **options))


def schedule_slot_confidence(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """How firm each observed slot of the weekly schedule is: the modal place's share
    of the visits starting in that slot, so a habit can be told from a coin toss."""
    return ops.slot_confidence(slot_place_counts(spark, tables_dir, **options))


def rank_hourly_places(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Places of each subject and hour ranked by visits starting in that hour."""
    hourly = ops.hourly_place_counts(slot_place_counts(spark, tables_dir, **options))
    return ops.rank_hourly_places(hourly).select("subject_id", "hour", "place", "n", "rank")


def top_hourly_place(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The schedule's fallback: each subject's top place per hour."""
    hourly = ops.hourly_place_counts(slot_place_counts(spark, tables_dir, **options))
    return ops.top_hourly_place(hourly)


def weekly_schedule(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """168 slots per subject with the place and the fill rule used."""
    return ops.weekly_schedule(slot_place_counts(spark, tables_dir, **options))


def weekly_schedule_wide(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The weekly schedule as 24 rows per subject, one column per weekday."""
    return ops.pivot_schedule(weekly_schedule(spark, tables_dir, **options))


def schedule_place_codes(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Each slot's place with a per-subject colour code."""
    return ops.place_codes(weekly_schedule(spark, tables_dir, **options))


def schedule_fill_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Slots per fill rule for every subject with a schedule."""
    return ops.fill_counts(weekly_schedule(spark, tables_dir, **options))


def schedule_load_audit(spark: SparkSession, tables_dir: str, start: str | None = ops.SCHEDULE_START,
                        end: str | None = ops.SCHEDULE_END,
                        name_length: int | None = ops.NAME_LENGTH) -> DataFrame:
    """Staged documents, loadable visits and in-range visits per subject."""
    return ops.load_audit(staged_keys(spark, tables_dir), loadable_visits(spark, tables_dir, name_length), start, end)


def schedule_before_after(spark: SparkSession, tables_dir: str, start: str | None = None,
                          end: str | None = None, name_length: int | None = ops.NAME_LENGTH) -> DataFrame:
    """The weekly schedule in the year before and the year from 2020-03-01.

    Both periods come from one pass: each visit is labelled with the period whose
    range holds its start, and the schedule is grouped by subject and period.  ``start`` and
    ``end`` narrow both periods down.
    """
    period = None
    for label, first, last in PERIOD_RANGES:
        cond = ops.in_range(first, last)
        period = F.when(cond, F.lit(label)) if period is None else period.when(cond, F.lit(label))
    visits = ops.with_slot(
        schedule_visits_frame(spark, tables_dir, start, end, name_length).withColumn("period", period)
        .filter(F.col("period").isNotNull()))
    by = ["subject_id", "period"]
    return ops.weekly_schedule(ops.slot_place_counts(visits, by), by)


def schedule_changes(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None, name_length: int | None = None) -> DataFrame:
    """Weekly slots whose usual place changed from one calendar year to the next, as after a
    move, a new job or a new habit."""
    visits = schedule_visits_frame(spark, tables_dir, start, end, name_length)
    return ops.yearly_changes(visits).select(
        "subject_id", "year", "day_of_week", "hour", "place_before", "place_after", "n_before", "n_after")


def routine_sequences(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None, name_length: int | None = None,
                      more_than: int = routines.MORE_THAN_DAYS) -> DataFrame:
    """Runs of three or more places that a person often visits one after another on a day."""
    visits = schedule_visits_frame(spark, tables_dir, start, end, name_length)
    return routines.frequent_runs(written_copy(routines.daily_places(visits), "days"), more_than)


def schedule_forecast(spark: SparkSession, tables_dir: str, start: str = ops.SCHEDULE_START,
                      end: str = ops.SCHEDULE_END, test_start: str = "2019-07-01",
                      test_end: str = "2019-12-31T23:59:59.999999Z",
                      name_length: int | None = ops.NAME_LENGTH) -> DataFrame:
    """How well the weekly schedule predicts the visits of a later range, by fill rule, next to a
    guess that always names the person's most frequent place."""
    known, later = ops.in_range(start, end), ops.in_range(test_start, test_end)
    visits = ops.with_slot(loadable_visits(spark, tables_dir, name_length).where(known | later))
    # Written once, so that the documents are parsed once for both ranges.
    counts = written_copy(visits.withColumn("later", later).groupBy(
        "subject_id", "later", "day_of_week", "hour", "place").agg(
        F.count("*").alias("n"), F.min(F.struct("base_name", "entry_pos")).alias("first_seen")), "slots")
    before = counts.where("not later")
    return ops.forecast_hits(ops.weekly_schedule(before), before, counts.where("later"))
