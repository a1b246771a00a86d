"""End-to-end jobs: ingest, refine, load and report.

Some jobs ship a reference SQL statement (``<name>.sql`` beside the code) that
states the same result over the raw tables registered as views under their
own names; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement ``name`` shipped with the jobs."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
