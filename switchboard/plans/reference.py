"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` computes the same rows as the named query over the
nine tables registered as views under their names (DuckDB dialect).  The
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
