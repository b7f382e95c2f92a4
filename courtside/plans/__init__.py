"""The jobs: each function takes DataFrames of landed tables and returns its result table.

Some jobs have a ``<name>.sql`` file beside their module: the same result stated as plain
SQL over the landing tables, used to check the job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL statement of result ``name`` kept beside the job's code."""
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every SQL statement kept beside the jobs, by result name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
