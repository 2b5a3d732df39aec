"""DuckDB SQL that states what some reports return, used to test the Spark jobs.

Each ``<report>.sql`` file reads the tables ``export_members``, ``activity_segments``
and ``place_visits`` registered as views, and returns the same columns as the job of
the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
