"""Ingest jobs: export documents into the stored trip and visit tables.

The report, the new rows and the upserts read the semantic members once and parse
them with a fixed schema; the new rows are written once below the checkpoint folder
before they are numbered, so numbering does not parse the documents again.  New ids continue after each table's
largest id, in (archive_path, member_path, entry_pos) order (see ``wayline.operators.ids``).

``run_ingest`` performs the whole batch ingest with side effects: it appends the
new rows to both tables, writes the corrupt and key-less members to a quarantine
table and the keys of the current document copies (subject, base name, member id
and path, number of copies) to the staged set.  The new rows of both tables become visible
together, as one version of the tables (see ``wayline.sources.tables``), when all outputs are
written.  A failed run therefore leaves both tables unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import base_name, is_semantic_member
from wayline.operators import timeline
from wayline.operators.ids import next_id, written_copy
from wayline.plans.documents import semantic_members
from wayline.sources.documents import entry_kind, explode_entries, number, parse_documents
from wayline.sources.members import stage_latest_documents
from wayline.sources.tables import (
    ACTIVITY_SEGMENTS,
    PLACE_VISITS,
    path_exists,
    publish_version,
    read_members,
    read_segments,
    read_stored,
    read_visits,
    stored_folders,
    write_folder,
)

THRESHOLD = timeline.DEFAULT_THRESHOLD
REPORT_COLUMNS = ["member_id", "subject_id", "member_path", "status", "n_entries",
                  "n_segments", "n_visits"]


def _entries(parsed: DataFrame) -> DataFrame:
    return explode_entries(parsed, ["member_id", "subject_id", "archive_path", "member_path"])


def parsed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_documents(semantic_members(spark, tables_dir))


def _count_elements(pred) -> Column:
    arr = F.coalesce(F.col("doc.timelineObjects"), F.array())
    counted = F.aggregate(arr, F.lit(0).cast("long"),
                          lambda acc, e: acc + F.when(pred(e), 1).otherwise(0))
    return F.when(F.col("status") == "ok", counted).otherwise(F.lit(0).cast("long"))


def ingest_report(parsed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per semantic member: status, element count and rows it adds to each table.

    Counted per document with array functions, so the report needs no shuffle.
    """
    def seg_kept(e):
        keep = entry_kind(e) == "segment"
        if threshold:
            conf = F.upper(F.coalesce(e["activitySegment"]["confidence"], F.lit("UNKNOWN")))
            keep = keep & (conf != "LOW")
        return keep

    def vis_kept(e):
        conf = F.coalesce(number(e["placeVisit"]["visitConfidence"]), F.lit(0.0))
        return (entry_kind(e) == "visit") & (conf >= F.lit(float(threshold)))

    n_entries = F.when(F.col("status") == "ok", F.size("doc.timelineObjects")).otherwise(0)
    return parsed.select(
        "member_id", "subject_id", "member_path", "status",
        n_entries.cast("long").alias("n_entries"),
        _count_elements(seg_kept).alias("n_segments"),
        _count_elements(vis_kept).alias("n_visits"),
    )


def ingest_takeout_exports(spark: SparkSession, tables_dir: str,
                           threshold: float = THRESHOLD) -> DataFrame:
    """Outcome of ingesting every semantic member: status and rows added per table."""
    return ingest_report(parsed_members(spark, tables_dir), threshold)


def new_segment_rows(spark: SparkSession, tables_dir: str,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Trip rows the export documents add, with ids after the stored ones."""
    entries = _entries(parsed_members(spark, tables_dir))
    return timeline.new_segment_rows(entries, next_id(read_segments(spark, tables_dir)), threshold,
                                     save_rows=True)


def new_visit_rows(spark: SparkSession, tables_dir: str,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Visit rows the export documents add, with ids after the stored ones."""
    entries = _entries(parsed_members(spark, tables_dir))
    return timeline.new_visit_rows(entries, next_id(read_visits(spark, tables_dir)), threshold,
                                   save_rows=True)


def upsert_segment_rows(spark: SparkSession, tables_dir: str,
                      threshold: float = THRESHOLD) -> DataFrame:
    """New trip rows not yet stored from the same member and position."""
    stored = read_segments(spark, tables_dir)
    entries = _entries(parsed_members(spark, tables_dir))
    fresh = timeline.drop_already_stored(timeline.candidate_segment_rows(entries, threshold), stored)
    return timeline.number_new_rows(fresh, next_id(stored), timeline.SEGMENT_COLUMNS,
                                    save_rows=True)


def upsert_visit_rows(spark: SparkSession, tables_dir: str,
                      threshold: float = THRESHOLD) -> DataFrame:
    """New visit rows not yet stored from the same member and position."""
    stored = read_visits(spark, tables_dir)
    entries = _entries(parsed_members(spark, tables_dir))
    fresh = timeline.drop_already_stored(timeline.candidate_visit_rows(entries, threshold), stored)
    return timeline.number_new_rows(fresh, next_id(stored), timeline.VISIT_COLUMNS,
                                    save_rows=True)


def confidence_filter_report(spark: SparkSession, tables_dir: str,
                             threshold: float = THRESHOLD) -> DataFrame:
    """Per subject, trip and visit elements seen and kept by the confidence rules."""
    return timeline.confidence_filter_report(_entries(parsed_members(spark, tables_dir)), threshold)


def _added_rows(report: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The report with ``column`` counting the rows that each document really adds."""
    counts = rows.groupBy("archive_path", "member_path").agg(F.count("*").alias("_n"))
    return (report.drop(column).join(counts, ["archive_path", "member_path"], "left")
            .withColumn(column, F.coalesce("_n", F.lit(0).cast("long"))).drop("_n"))


def run_ingest(
    spark: SparkSession,
    members: DataFrame,
    tables_dir: str,
    quarantine_path: str,
    staged_path: str,
    threshold: float = THRESHOLD,
    skip_stored: bool = False,
) -> DataFrame:
    """Ingest ``members`` into the trip and visit tables under ``tables_dir``.

    Missing tables are created.  Returns the per-member report.  Every kept element
    is appended, as a plain re-run of an ingest would; with ``skip_stored`` only
    elements not yet stored from the same member and position are, which makes a
    re-run add nothing.
    """
    version, folders = stored_folders(spark, tables_dir)
    semantic = members.filter(is_semantic_member("member_path")).withColumn(
        "base_name", base_name("member_path"))
    parsed = parse_documents(semantic).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        entries = _entries(parsed)
        stored_seg, stored_vis = (
            read_stored(spark, tables_dir, name, create=True) for name in (ACTIVITY_SEGMENTS, PLACE_VISITS))
        seg_new = timeline.candidate_segment_rows(entries, threshold)
        vis_new = timeline.candidate_visit_rows(entries, threshold)
        if skip_stored:
            seg_new = timeline.drop_already_stored(seg_new, stored_seg)
            vis_new = timeline.drop_already_stored(vis_new, stored_vis)
        seg_rows = timeline.number_new_rows(seg_new, next_id(stored_seg), timeline.SEGMENT_COLUMNS)
        vis_rows = timeline.number_new_rows(vis_new, next_id(stored_vis), timeline.VISIT_COLUMNS)
        report = ingest_report(parsed, threshold).join(
            parsed.select("member_id", "archive_path"), "member_id")
        for rows, column in ((seg_new, "n_segments"), (vis_new, "n_visits")):
            report = _added_rows(report, rows, column)
        report = written_copy(report.select(*REPORT_COLUMNS), "ingest-report")
        added = {name: write_folder(rows, tables_dir, name)
                 for name, rows in ((ACTIVITY_SEGMENTS, seg_rows), (PLACE_VISITS, vis_rows))}
        bad = parsed.filter(F.col("status") != "ok").select(
            "member_id", "subject_id", "archive_path", "member_path", "status", "content")
        if path_exists(spark, quarantine_path):
            bad = bad.join(spark.read.schema(bad.schema).parquet(quarantine_path), "member_id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
        # The staged set holds keys into the members table, not document text: a join
        # back to the text would shuffle every document on member_id.
        stage_latest_documents(members).write.mode("overwrite").parquet(staged_path)
        publish_version(spark, tables_dir, version, {name: [*folders[name], added[name]] for name in folders})
        return report
    finally:
        parsed.unpersist()


def ingest_from_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Convenience wrapper: ingest the members table of ``tables_dir`` into ``out_dir``."""
    return run_ingest(
        spark, read_members(spark, tables_dir), out_dir,
        f"{out_dir.rstrip('/')}/quarantine.parquet",
        f"{out_dir.rstrip('/')}/staged_documents.parquet")
