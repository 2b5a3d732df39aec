"""Who meets whom at shared places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from wayline.operators.ids import written_copy


def monthly_stays(visits: DataFrame) -> DataFrame:
    """``month, place_id, subject_id, start, end``: visits cut at the ends of UTC months, in
    microseconds, each once.

    Visits without a place, or that don't end after they start, are left out.
    """
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    spans = visits.where("place_id is not null and end_ts > start_ts").select(
        "place_id", "subject_id", start.alias("start"), end.alias("end"),
        F.explode(F.sequence(F.trunc(utc_date("start_ts"), "month"),
                             F.trunc(utc_date(F.timestamp_micros(end - 1)), "month"),
                             F.expr("interval 1 month"))).alias("month"))
    first, following = (F.unix_date(day).cast("long") * MICROS_PER_DAY for day in (F.col("month"), F.add_months("month", 1)))
    return spans.select("month", "place_id", "subject_id", F.greatest("start", first).alias("start"),
                        F.least("end", following).alias("end")).distinct()


def meetings(stays: DataFrame) -> DataFrame:
    """``month, a, b``: the pairs of subjects, a before b, that are at one place at the same time.

    Two stays overlap if one begins during the other, so every arrival is compared with those
    who are present in its hour.  Places that only one person visits in a month, such as most
    homes, are left out first.  A busy place is spread over its hours, and the work grows with
    the number of people who really meet there.
    """
    shared = stays.groupBy("month", "place_id").agg(F.min("subject_id").alias("one"), F.max("subject_id").alias("other"))
    stays = stays.join(shared.where("one < other").select("month", "place_id"), ["month", "place_id"], "left_semi")
    hour, last_hour = F.floor(F.col("start") / MICROS_PER_HOUR), F.floor((F.col("end") - 1) / MICROS_PER_HOUR)
    arrivals = stays.select("month", "place_id", hour.alias("hour"), "subject_id", F.col("start").alias("at"))
    present = stays.select("month", "place_id", F.explode(F.sequence(hour, last_hour)).alias("hour"),
                           F.col("subject_id").alias("other"), "start", "end")
    # Of two people who arrive at the same instant, one finds the other.
    found = "other != subject_id and at < end and (start < at or (start = at and other < subject_id))"
    return arrivals.distinct().join(present, ["month", "place_id", "hour"]).where(found).select(
        "month", F.least("subject_id", "other").alias("a"), F.greatest("subject_id", "other").alias("b")).distinct()


def monthly_contacts(visits: DataFrame) -> DataFrame:
    """Per UTC month: people with a visit, pairs of them that meet, people who meet nobody, and
    the mean number of others that a person meets.

    ``visits`` hold subject_id, place_id, start_ts and end_ts.  A visit includes its start but
    not its end.  A pair counts once a month, however often and wherever it meets.
    """
    stays = written_copy(monthly_stays(visits), "stays")
    people = stays.select("month", "subject_id").distinct().groupBy("month").agg(F.count("*").alias("n_people"))
    social = meetings(stays).select("month", F.explode(F.array("a", "b")).alias("subject_id")).groupBy(
        "month", "subject_id").agg(F.count("*").alias("n")).groupBy("month").agg(
        F.count("*").alias("n_social"), F.sum("n").alias("n_contacts"))
    joined = people.join(social, "month", "left").na.fill(0, ["n_social", "n_contacts"])
    return joined.select(
        "month", "n_people", (F.col("n_contacts") / 2).cast("long").alias("n_pairs"),
        (F.col("n_people") - F.col("n_social")).alias("n_alone"),
        (F.col("n_contacts") / F.col("n_people")).alias("mean_contacts"))
