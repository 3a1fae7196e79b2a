"""Composed jobs: staging, the warehouse load, reports and audits.

Some queries carry a DuckDB statement of what they compute, in a ``.sql``
file of the same name beside their code; :func:`reference_sql` returns it.
Tests run both over the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
