"""Reference DuckDB queries defining the expected output of the corpus jobs, as far as SQL can express it.

Each query reads ``documents`` and is written for clarity, not for scale.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
