"""Builders of small member tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

SEM = "Takeout/Location History/Semantic Location History/"
MEMBER_DDL = ("member_id long, subject_id string, archive_path string, member_path string, "
              "landed_at timestamp, content string")


def members_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (member_id, subject_id, archive_path, member_path, landed_at, content);
    content may be a dict (dumped to JSON) or text."""
    out = []
    for mid, sid, arch, path, landed, content in rows:
        if isinstance(content, (dict, list)):
            content = json.dumps(content)
        out.append((mid, sid, arch, path, landed, content))
    return spark.createDataFrame(out, MEMBER_DDL)


def one_document(spark: SparkSession, doc, subject="s1", base="2020/2020_MARCH.json",
                 archive="exports/s1/takeout-1-001.zip") -> DataFrame:
    return members_frame(spark, [(1, subject, archive, SEM + base,
                                  dt.datetime(2021, 1, 1), doc)])


def write_tables(tmp: str, **frames: DataFrame) -> str:
    for name, df in frames.items():
        df.write.parquet(f"{tmp}/{name}.parquet")
    return tmp
