"""Data-quality reports and repairs of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import reports
from wayline.sources.tables import (
    ACTIVITY_SEGMENTS,
    PLACE_VISITS,
    publish_version,
    read_segments,
    read_stored,
    read_visits,
    stored_folders,
    write_folder,
)


def coordinate_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, stored trips and visits and how many keep their coordinates."""
    return reports.coordinate_filter_report(
        read_segments(spark, tables_dir), read_visits(spark, tables_dir))


def timestamp_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and subject, missing and unparsable start and end timestamps."""
    return reports.timestamp_parse_counts(
        read_segments(spark, tables_dir), ACTIVITY_SEGMENTS
    ).unionByName(reports.timestamp_parse_counts(read_visits(spark, tables_dir), PLACE_VISITS))


def dedupe_activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows with repeats from re-run ingests merged, keeping the smallest id."""
    return reports.dedupe_rows(read_segments(spark, tables_dir))


def dedupe_place_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows with repeats from re-run ingests merged, keeping the smallest id."""
    return reports.dedupe_rows(read_visits(spark, tables_dir))


def repair_table(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Replace a stored table by its deduplicated rows (without n_copies).

    Readers see the old table until all rows of the new one are written.
    """
    version, folders = stored_folders(spark, tables_dir)
    kept = reports.dedupe_rows(read_stored(spark, tables_dir, name)).drop("n_copies")
    publish_version(spark, tables_dir, version, {**folders, name: [write_folder(kept, tables_dir, name)]})
