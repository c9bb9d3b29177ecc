"""Reference SQL for DuckDB, one ``<query>.sql`` file beside the plan modules.

Each file states what a query returns over the input tables (registered as
views under their table names); the tests compare the Spark plans with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
