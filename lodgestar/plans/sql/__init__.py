"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` reads the tables as views named like their files
(``bookings``, ``dw_fact_booking``, ...) and is used by the test suite to
check the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
