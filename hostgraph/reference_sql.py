"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file sits beside the module that implements the job and
reads the input tables as views named ``conn_archive``, ``log_messages``,
``spool_lines``, ``range_requests`` and ``watch_requests``.  The tests run the
Spark job and the SQL on the same small tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def available() -> dict[str, Path]:
    """Job name -> path of its reference SQL."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return available()[name].read_text()
