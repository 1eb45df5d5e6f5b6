"""DuckDB reference SQL of the named queries whose result is fully determined.

Each file in ``sql/`` states in plain SQL what one named query returns, over
views named after the input tables (``well_landing``, ``completion_designs``,
``well_readings``).  The test suite runs both and compares the rows.  Queries
whose output depends on the clock, is approximate, or is open by design have
no file.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
