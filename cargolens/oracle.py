"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``cargolens/sql/<name>.sql`` file computes the result of the job of the
same name over the input tables registered as views under their names. The
files are used to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
