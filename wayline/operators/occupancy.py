"""How many people are at a place at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.time import MICROS_PER_DAY

SLICE_MICROS = 7 * MICROS_PER_DAY


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Per place_id: the largest number of subjects present at once, the first instant with
    that number, the minutes with it, and all subjects ever present.

    ``visits`` hold subject_id, place_id, start_ts and end_ts; those without a place, or that
    don't end after they start, are ignored.  A visit includes its start but not its end.

    Visits are cut into weeks, so that a busy place is spread over tasks: a week knows everybody
    who is present in it.  Within a week, each person's visits are put in order first, and a visit
    counts only from where earlier ones end, so that overlapping visits count once.
    """
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    spans = visits.where("place_id is not null and end_ts > start_ts").select(
        "place_id", "subject_id", start.alias("start"), end.alias("end"))
    week = F.explode(F.sequence(F.floor(F.col("start") / SLICE_MICROS), F.floor((F.col("end") - 1) / SLICE_MICROS)))
    first, last = F.col("week") * SLICE_MICROS, (F.col("week") + 1) * SLICE_MICROS
    pieces = spans.select("*", week.alias("week")).select(
        "place_id", "week", "subject_id", F.greatest("start", first).alias("start"), F.least("end", last).alias("end"))
    earlier = Window.partitionBy("place_id", "week", "subject_id").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1)
    stays = pieces.withColumn("covered", F.max("end").over(earlier)).select(
        "place_id", "week", F.greatest("start", "covered").alias("start"), "end").where("end > start")
    # Dealt out before arrivals and departures are told apart, a stay moves as one row.
    moves = stays.repartition("place_id", "week").select("place_id", "week", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("move")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("move")))))
    # The sum includes all moves of the same instant.
    everybody = Window.partitionBy("place_id", "week").orderBy("at")
    steps = moves.select("place_id", "at", F.sum("move").over(everybody).alias("people"),
                         (F.lead("at").over(everybody) - F.col("at")).alias("micros"))
    levels = steps.where("people > 0").groupBy("place_id", "people").agg(
        F.min("at").alias("at"), F.sum("micros").alias("micros"))
    peaks = levels.groupBy("place_id").agg(F.max(F.struct("people", "at", "micros")).alias("peak"))
    people = spans.select("place_id", "subject_id").distinct().groupBy("place_id").agg(F.count("*").alias("n_people"))
    return peaks.join(people, "place_id").select(
        "place_id", F.col("peak.people").alias("peak_people"), F.timestamp_micros("peak.at").alias("peak_start"),
        (F.col("peak.micros") / 60_000_000.0).alias("peak_minutes"), "n_people")
