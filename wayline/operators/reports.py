"""Data-quality reports over the stored tables: nothing is dropped, only counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.time import parse_analysis_timestamp


def coordinate_filter_report(segments: DataFrame, visits: DataFrame) -> DataFrame:
    """Per subject: stored trips and visits, and how many are located.

    The two tables are aggregated separately (each reduced map-side) and the small
    per-subject results are joined, so raw rows never meet.
    """
    seg = segments.groupBy("subject_id").agg(
        F.count("*").alias("n_segments"),
        F.count_if(F.col("start_latitude").isNotNull()
                   & F.col("start_longitude").isNotNull()).alias("n_located_segments"),
    )
    vis = visits.groupBy("subject_id").agg(
        F.count("*").alias("n_visits"),
        F.count_if(F.col("latitude").isNotNull()
                   & F.col("longitude").isNotNull()).alias("n_located_visits"),
    )
    zero = F.lit(0).cast("long")
    return seg.join(vis, "subject_id", "full_outer").select(
        "subject_id",
        F.coalesce("n_segments", zero).alias("n_segments"),
        F.coalesce("n_located_segments", zero).alias("n_located_segments"),
        F.coalesce("n_visits", zero).alias("n_visits"),
        F.coalesce("n_located_visits", zero).alias("n_located_visits"),
    )


def timestamp_parse_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per subject: rows, missing and unparsable start and end strings."""
    def bad(col: str):
        return F.col(col).isNotNull() & parse_analysis_timestamp(col).isNull()

    return df.groupBy("subject_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("start_timestamp").isNull()).alias("n_missing_start"),
        F.count_if(bad("start_timestamp")).alias("n_bad_start"),
        F.count_if(F.col("end_timestamp").isNull()).alias("n_missing_end"),
        F.count_if(bad("end_timestamp")).alias("n_bad_end"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def dedupe_rows(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per group of rows equal in everything but id (NULL equals NULL),
    carrying the smallest id and the group size as n_copies."""
    others = [c for c in df.columns if c != id_col]
    return (
        df.groupBy(*others)
        .agg(F.min(id_col).alias(id_col), F.count("*").alias("n_copies"))
        .select(id_col, *others, "n_copies")
    )
