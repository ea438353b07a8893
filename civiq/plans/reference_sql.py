"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each file in ``sql/`` is named after the job it states and reads the raw tables as views
named enrollment_raw, grievance_raw, district_pages and grievance_categories.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
