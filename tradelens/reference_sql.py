"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file sits beside the module that computes the query and
reads the input tables as views under their own names, with ``as_of``
pinned to the standard run date. The SQL is a second, independent statement
of the result used to test the Spark implementation; it is not executed by
the library.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Query name -> path of its reference SQL file."""
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return reference_sql_files()[name].read_text()
