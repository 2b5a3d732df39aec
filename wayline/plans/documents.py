"""Jobs over the raw export members: listing, staging, validation and explosion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import base_name, is_semantic_member
from wayline.sources import members as member_ops
from wayline.sources.documents import (
    entry_counts,
    entry_kind,
    explode_entries,
    parse_documents,
    timeline_schema,
)
from wayline.sources.tables import read_members


def semantic_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic members with the columns the parsers need.  The path filters reach
    the Parquet scan as pushed string filters."""
    return (
        read_members(spark, tables_dir)
        .filter(is_semantic_member("member_path"))
        .select("member_id", "subject_id", "archive_path", "member_path",
                base_name("member_path").alias("base_name"), "content")
    )


def archive_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: member count, semantic documents, directory entries, other files."""
    return member_ops.archive_contents(read_members(spark, tables_dir))


def select_timeline_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member holding a semantic timeline document, with its base name."""
    return member_ops.select_timeline_members(read_members(spark, tables_dir))


def stage_latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current copy of each document per subject and base name."""
    return member_ops.stage_latest_documents(read_members(spark, tables_dir))


def conflicting_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents exported several times for a person with differing text."""
    return member_ops.conflicting_document_copies(read_members(spark, tables_dir))


def validate_timeline_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each semantic document and its element counts by kind."""
    schema = timeline_schema(segments=False, visits=False)
    parsed = parse_documents(semantic_members(spark, tables_dir), schema=schema)
    return entry_counts(parsed).select(
        "member_id", "subject_id", "status",
        "n_segment_entries", "n_visit_entries", "n_other_entries")


def explode_timeline_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every ok semantic document, routed by kind."""
    schema = timeline_schema(segments=False, visits=False)
    parsed = parse_documents(semantic_members(spark, tables_dir), schema=schema)
    entries = explode_entries(parsed, ["member_id", "subject_id"])
    return entries.select("member_id", "subject_id", "entry_pos",
                          entry_kind(F.col("entry")).alias("kind"))
