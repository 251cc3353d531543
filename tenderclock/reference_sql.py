"""Reference SQL kept beside the operators, as an independent statement of results.

Each ``<query>.sql`` file states, in plain SQL over the source tables
registered as views under their own names, what the job of the same name
returns with the default parameters.  The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_PACKAGE / folder).glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)
