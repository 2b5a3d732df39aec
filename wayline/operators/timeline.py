"""Timeline entries flattened into trip and visit rows, with the ingest confidence rules.

Trips (``activitySegment``) pass unless their upper-cased confidence label is
``LOW``; an absent or null label counts as ``UNKNOWN`` and passes.  Visits
(``placeVisit`` without an ``activitySegment`` key) pass when ``visitConfidence``
is at least the threshold, an absent value counting as 0.  An element carrying
both keys is a trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.text import e7_to_degrees, normalize_confidence, source_file
from wayline.operators.ids import assign_consecutive_ids
from wayline.sources.documents import entry_kind, explode_entries, number, parse_documents
from wayline.sources.tables import SEGMENT_COLUMNS, VISIT_COLUMNS

DEFAULT_THRESHOLD = 50


def segment_entries(entries: DataFrame) -> DataFrame:
    """Elements with an activitySegment key."""
    return entries.filter(entry_kind(F.col("entry")) == "segment")


def visit_entries(entries: DataFrame) -> DataFrame:
    """Elements with a placeVisit key and no activitySegment key."""
    return entries.filter(entry_kind(F.col("entry")) == "visit")


def segment_kept(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Trip confidence rule: any non-zero threshold drops ``LOW`` in any letter case."""
    if not threshold:
        return F.lit(True)
    return normalize_confidence(F.col("entry.activitySegment.confidence")) != "LOW"


def visit_kept(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Visit confidence rule: keep at least ``threshold``; missing compares as 0."""
    conf = F.coalesce(number(F.col("entry.placeVisit.visitConfidence")), F.lit(0.0))
    return conf >= F.lit(float(threshold))


def flatten_segments(entries: DataFrame) -> DataFrame:
    """Trip rows in stored column order, without id."""
    s = F.col("entry.activitySegment")
    return entries.select(
        s["duration"]["startTimestamp"].alias("start_timestamp"),
        s["duration"]["endTimestamp"].alias("end_timestamp"),
        e7_to_degrees(number(s["startLocation"]["latitudeE7"])).alias("start_latitude"),
        e7_to_degrees(number(s["startLocation"]["longitudeE7"])).alias("start_longitude"),
        e7_to_degrees(number(s["endLocation"]["latitudeE7"])).alias("end_latitude"),
        e7_to_degrees(number(s["endLocation"]["longitudeE7"])).alias("end_longitude"),
        number(s["distance"]).alias("distance_meters"),
        normalize_confidence(s["confidence"]).alias("confidence"),
        s["waypointPath"]["travelMode"].alias("travel_mode"),
        "subject_id",
        source_file("archive_path", "member_path").alias("source_file"),
        "entry_pos",
        "archive_path",
        "member_path",
    )


def flatten_visits(entries: DataFrame) -> DataFrame:
    """Visit rows in stored column order, without id.  A numeric name becomes its text."""
    v = F.col("entry.placeVisit")
    loc = v["location"]
    return entries.select(
        loc["name"].cast("string").alias("place_name"),
        loc["placeId"].alias("place_id"),
        e7_to_degrees(number(loc["latitudeE7"])).alias("latitude"),
        e7_to_degrees(number(loc["longitudeE7"])).alias("longitude"),
        loc["address"].alias("address"),
        v["duration"]["startTimestamp"].alias("start_timestamp"),
        v["duration"]["endTimestamp"].alias("end_timestamp"),
        number(v["visitConfidence"]).alias("visit_confidence"),
        "subject_id",
        source_file("archive_path", "member_path").alias("source_file"),
        "entry_pos",
        "archive_path",
        "member_path",
    )


def timeline_entries(semantic_members: DataFrame) -> DataFrame:
    """Parse semantic members and explode the ok ones into elements."""
    parsed = parse_documents(semantic_members)
    return explode_entries(
        parsed, ["member_id", "subject_id", "archive_path", "member_path"])


def candidate_segment_rows(entries: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return flatten_segments(segment_entries(entries).filter(segment_kept(threshold)))


def candidate_visit_rows(entries: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return flatten_visits(visit_entries(entries).filter(visit_kept(threshold)))


def number_new_rows(rows: DataFrame, start: Column | int, columns: list[str],
                    save_rows: bool = False) -> DataFrame:
    """Give candidate rows consecutive ids from ``start`` in
    (archive_path, member_path, entry_pos) order and keep the stored columns.

    ``save_rows`` writes the candidates once first, so documents that are not
    persisted are parsed once rather than twice (see ``assign_consecutive_ids``).
    """
    numbered = assign_consecutive_ids(
        rows, ["archive_path", "member_path"], "entry_pos", start, save_rows=save_rows)
    return numbered.select(*columns)


def new_segment_rows(entries: DataFrame, start: Column | int,
                     threshold: float = DEFAULT_THRESHOLD, save_rows: bool = False) -> DataFrame:
    return number_new_rows(candidate_segment_rows(entries, threshold), start, SEGMENT_COLUMNS,
                           save_rows)


def new_visit_rows(entries: DataFrame, start: Column | int,
                   threshold: float = DEFAULT_THRESHOLD, save_rows: bool = False) -> DataFrame:
    return number_new_rows(candidate_visit_rows(entries, threshold), start, VISIT_COLUMNS,
                           save_rows)


def drop_already_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose (source_file, entry_pos) is not yet in the stored table."""
    keys = stored.select("source_file", "entry_pos")
    return candidates.join(keys, ["source_file", "entry_pos"], "left_anti")


def confidence_filter_report(entries: DataFrame,
                             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per subject, trip and visit elements seen and kept by the ingest rules."""
    kind = entry_kind(F.col("entry"))
    is_seg = kind == "segment"
    is_vis = kind == "visit"
    return (
        entries.filter(is_seg | is_vis)
        .groupBy("subject_id")
        .agg(
            F.count_if(is_seg).alias("n_segment_entries"),
            F.count_if(is_seg & segment_kept(threshold)).alias("n_segments_kept"),
            F.count_if(is_vis).alias("n_visit_entries"),
            F.count_if(is_vis & visit_kept(threshold)).alias("n_visits_kept"),
        )
    )
