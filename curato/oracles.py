"""SQL statements of what a query returns, for the queries plain SQL can state.

Each `<query>.sql` file beside the code that implements the query is
written for DuckDB over the same tables, registered as views under their
table names.  The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def result_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
