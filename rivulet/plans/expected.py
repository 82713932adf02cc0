"""Expected-result SQL for the jobs whose result SQL can state exactly.

Each file in ``sql/`` is named after its job and runs on DuckDB over the
event logs registered as views under their table names.  The test suite
compares every job with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
