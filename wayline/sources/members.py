"""Archive members: which hold semantic documents, which copy is current, what an
archive contains and where re-exports disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.text import base_name, is_semantic_member


def select_timeline_members(members: DataFrame) -> DataFrame:
    """Members holding semantic timeline documents, at any depth below the semantic
    folder, with their base names.  Content is not inspected."""
    return (
        members.filter(is_semantic_member("member_path"))
        .select("member_id", "subject_id", "archive_path", "member_path",
                base_name("member_path").alias("base_name"))
    )


def stage_latest_documents(members: DataFrame) -> DataFrame:
    """One member per (subject_id, base_name): the copy landed last.

    Ties go to the greatest archive_path, then member_path.  Only keys travel: the
    aggregate reduces each partition before the shuffle, and the document text
    stays where it is, so a later job joins back on member_id.
    """
    semantic = members.filter(is_semantic_member("member_path")).select(
        "subject_id", base_name("member_path").alias("base_name"),
        F.struct("landed_at", "archive_path", "member_path", "member_id").alias("copy"),
    )
    return (
        semantic.groupBy("subject_id", "base_name")
        .agg(F.max("copy").alias("kept"), F.count("*").alias("n_copies"))
        .select("subject_id", "base_name", "kept.member_id", "kept.archive_path",
                "kept.member_path", "n_copies")
    )


def archive_contents(members: DataFrame) -> DataFrame:
    """Per archive: members, semantic documents, directory entries and other files."""
    semantic = is_semantic_member("member_path")
    directory = F.col("content").isNull()
    return members.groupBy("archive_path").agg(
        F.min("subject_id").alias("subject_id"),
        F.count("*").alias("n_members"),
        F.count_if(semantic).alias("n_semantic"),
        F.count_if(~semantic & directory).alias("n_directories"),
        F.count_if(~semantic & ~directory).alias("n_other"),
        F.min("landed_at").alias("first_landed_at"),
    )


def conflicting_document_copies(members: DataFrame) -> DataFrame:
    """Documents exported more than once for a person whose copies differ.

    Copies are compared by a SHA-256 digest of their text, so only 32-byte digests
    are shuffled, never the documents; a NULL text counts as one version.
    """
    digest = F.sha2(F.col("content"), 256)
    semantic = members.filter(is_semantic_member("member_path")).select(
        "subject_id", base_name("member_path").alias("base_name"),
        F.coalesce(digest, F.lit("null")).alias("version"),
    )
    per_version = semantic.groupBy("subject_id", "base_name", "version").agg(
        F.count("*").alias("n"))
    return (
        per_version.groupBy("subject_id", "base_name")
        .agg(F.sum("n").alias("n_copies"), F.count("*").alias("n_versions"))
        .filter((F.col("n_copies") >= 2) & (F.col("n_versions") >= 2))
    )
