"""Ingest documents again, in place of the rows that earlier ingests stored for them."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import base_name, is_semantic_member
from wayline.operators import timeline
from wayline.operators.ids import next_id, written_copy
from wayline.sources.documents import entry_counts, explode_entries, parse_documents, timeline_schema
from wayline.sources.tables import (
    ACTIVITY_SEGMENTS,
    PLACE_VISITS,
    branch_tables,
    publish_version,
    read_members,
    read_stored,
    stored_folders,
    write_folder,
)
from wayline.streaming.common import shared_work_dir

DOCUMENT = ["subject_id", "base_name"]


def latest_filled_documents(semantic: DataFrame) -> DataFrame:
    """Per subject and base name, the latest copy that is valid and holds trips or visits."""
    parsed = parse_documents(semantic, schema=timeline_schema(segments=False, visits=False))
    filled = entry_counts(parsed).where("status = 'ok' and n_segment_entries + n_visit_entries > 0")
    copy = F.max(F.struct("landed_at", "archive_path", "member_path", "member_id"))
    return filled.groupBy(*DOCUMENT).agg(copy.alias("copy")).select(*DOCUMENT, "copy.member_id")


def _rows_per_document(rows: DataFrame, *also: str) -> DataFrame:
    return rows.groupBy("subject_id", base_name("source_file").alias("base_name"), *also).agg(F.count("*").alias("n"))


def _path(location: str) -> str:
    return unquote(urlparse(location).path).rstrip("/")


def replace_documents(spark: SparkSession, tables_dir: str, name: str, folders: list[str], taken: DataFrame,
                      fresh: DataFrame) -> tuple[list[str], DataFrame, DataFrame]:
    """Write the table ``name`` with ``fresh`` rows instead of those of the documents ``taken``.

    Only folders that hold such rows are written anew; the others stay part of the table.
    Returns the new list of folders, and the removed and the added rows per document.
    """
    added = write_folder(fresh, tables_dir, name)
    added_rows = _rows_per_document(spark.read.parquet(added))
    if not folders:
        return [added], added_rows.limit(0), added_rows
    stored = spark.read.parquet(*folders)
    located = stored.select("subject_id", "source_file", F.col("_metadata.file_path").alias("file")).withColumn(
        "folder", F.expr("left(file, length(file) - length(substring_index(file, '/', -1)) - 1)"))
    removed = written_copy(_rows_per_document(located, "folder").join(taken, DOCUMENT, "left_semi"), "removed")
    touched = {_path(row.folder) for row in removed.select("folder").distinct().collect()}
    # A table can also be a single file.
    changed = [f for f in folders if _path(f) in touched or _path(f).rpartition("/")[0] in touched]
    kept = [f for f in folders if f not in changed]
    if changed:
        rows = spark.read.parquet(*changed).withColumn("base_name", base_name("source_file"))
        kept.append(write_folder(rows.join(taken, DOCUMENT, "left_anti").select(stored.columns), tables_dir, name))
    return [*kept, added], removed.groupBy(*DOCUMENT).agg(F.sum("n").alias("n")), added_rows


def reingest(spark: SparkSession, members: DataFrame, tables_dir: str, threshold: float = 0) -> DataFrame:
    """Replace the stored trips and visits of all documents in ``members``.

    The latest valid copy of a document that holds any trip or visit replaces all rows that
    the subject has from documents of that name, whichever archive they came from.  Both tables
    change at once, or not at all.  Returns, per document, the rows removed and added.
    """
    version, folders = stored_folders(spark, tables_dir)
    semantic = members.filter(is_semantic_member("member_path")).withColumn("base_name", base_name("member_path"))
    taken = written_copy(latest_filled_documents(semantic), "documents")
    entries = explode_entries(parse_documents(semantic), ["member_id", "subject_id", "archive_path", "member_path"])
    entries = entries.join(taken.select("member_id"), "member_id", "left_semi")
    new_rows = {ACTIVITY_SEGMENTS: timeline.new_segment_rows, PLACE_VISITS: timeline.new_visit_rows}
    report, version_folders = taken, {}
    for name, label in ((ACTIVITY_SEGMENTS, "segments"), (PLACE_VISITS, "visits")):
        start = next_id(read_stored(spark, tables_dir, name, create=True))
        fresh = new_rows[name](entries, start, threshold, save_rows=True)
        version_folders[name], removed, added = replace_documents(
            spark, tables_dir, name, folders[name], taken, fresh)
        for counts, change in ((removed, "removed"), (added, "added")):
            column = f"n_{label}_{change}"
            report = report.join(counts.withColumnRenamed("n", column), DOCUMENT, "left").fillna(0, [column])
    report = written_copy(report, "reingest-report")
    publish_version(spark, tables_dir, version, version_folders)
    return report


def reingest_at_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0) -> DataFrame:
    """Rows that every document loses and gains when all exports are ingested again at another
    confidence threshold.

    Works on a branch of the stored tables below the checkpoint folder; ``reingest`` changes the
    tables themselves.
    """
    branch = branch_tables(spark, tables_dir, shared_work_dir(spark, "reingest"))
    return reingest(spark, read_members(spark, tables_dir), branch, threshold)
