"""SQL statements that state what some jobs return, kept beside the jobs.

Each ``<name>.sql`` file in this folder is a DuckDB query over the input
tables registered as views under their own names. The test suite runs them and
compares their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
