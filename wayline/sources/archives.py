"""Export archives: ZIP files expanded into one row per member.

Spark has no ZIP source, so archives are listed and loaded with the ``binaryFile``
source (one row per archive, parallel across files) and expanded by ``mapInPandas``
on the executors.  Members are emitted in bounded batches, so one large archive
never becomes one large pandas frame.  A ZIP is read by a single task, and
``binaryFile`` stops at 2 GiB per file: larger archives must be unpacked first and
their JSON read with ``spark.read.text(..., wholetext=True)``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXPANDED = T.StructType([
    T.StructField("archive_uri", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

_BATCH_BYTES = 64 << 20


def _expand(only_prefix: str | None, only_suffix: str | None):
    def wanted(name: str) -> bool:
        if only_prefix is not None and not name.startswith(only_prefix):
            return False
        return only_suffix is None or name.endswith(only_suffix)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, landed, blob in zip(batch["path"], batch["modificationTime"],
                                         batch["content"]):
                rows: list[tuple] = []
                size = 0
                with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                    for info in archive.infolist():
                        if not wanted(info.filename):
                            continue
                        text = None
                        if not info.is_dir():
                            text = archive.read(info).decode("utf-8", errors="replace")
                            size += len(text)
                        rows.append((uri, info.filename, landed, text))
                        if size >= _BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=_EXPANDED.names)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=_EXPANDED.names)
    return expand


def _strip_scheme(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def scan_archives(
    spark: SparkSession,
    root: str,
    subject_pattern: str = r"([0-9a-f]{16})/",
    only_prefix: str | None = None,
    only_suffix: str | None = None,
) -> DataFrame:
    """Expand every ``*.zip`` below ``root`` into export-member rows.

    Columns: member_id (a stable 64-bit hash of archive and member path), subject_id
    (the one group of ``subject_pattern`` found in the archive path), archive_path
    (relative to ``root``), member_path, landed_at (the archive's modification time)
    and content (NULL for directory entries).  ``only_prefix``/``only_suffix`` skip
    non-matching members inside the task, before their text is decoded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    expanded = files.select("path", "modificationTime", "content").mapInPandas(
        _expand(only_prefix, only_suffix), _EXPANDED)
    anchor = _strip_scheme(root).rstrip("/")
    rel = F.regexp_extract("archive_uri", r"^.*?\Q" + anchor + r"\E/(.*)$", 1)
    archive_path = F.when(rel != "", rel).otherwise(F.col("archive_uri"))
    out = expanded.select(archive_path.alias("archive_path"), "member_path",
                          "landed_at", "content")
    return out.select(
        F.xxhash64("archive_path", "member_path").alias("member_id"),
        F.regexp_extract("archive_path", subject_pattern, 1).alias("subject_id"),
        "archive_path", "member_path", "landed_at", "content",
    )
