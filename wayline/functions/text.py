"""String and coordinate helpers used while flattening timeline entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder that holds semantic timeline documents inside an export archive.
SEMANTIC_PREFIX = "Takeout/Location History/Semantic Location History/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def e7_to_degrees(c: Column | str) -> Column:
    """E7 integer coordinate to degrees.  Divides by 1e7 (not times 1e-7) for exact results."""
    return _col(c) / F.lit(1e7)


def normalize_confidence(c: Column | str) -> Column:
    """Trip confidence label: ``UNKNOWN`` when absent, upper-cased, not trimmed."""
    return F.upper(F.coalesce(_col(c), F.lit("UNKNOWN")))


def truncate_place_name(c: Column | str, n: int = 10) -> Column:
    """First ``n`` characters (code points) of a place name; NULL stays NULL."""
    if n < 0:
        raise ValueError("name length must not be negative")
    return F.substring(_col(c), 1, n)


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_semantic_member(member_path: Column | str) -> Column:
    """True for ``.json`` members below the semantic folder (case-sensitive)."""
    p = _col(member_path)
    return p.startswith(SEMANTIC_PREFIX) & p.endswith(".json")


def source_file(archive_path: Column | str, member_path: Column | str) -> Column:
    """``archive!member`` name of the document a row came from."""
    return F.concat(_col(archive_path), F.lit("!"), _col(member_path))
