"""Reference queries, in DuckDB SQL, that define the expected result of each deterministic job.

``<job>.sql`` is written for clarity, not for scale: it uses the self-joins, cross joins and
whole-station windows that the jobs avoid, so it serves as an independent check. It reads the source
tables by name and may use the views defined in ``shared/``. Timezone-aware timestamps are in UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_sql_jobs() -> list[str]:
    names = (entry.name for entry in _FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_job_sql(job: str) -> str:
    """Load the reference query for a job with its default parameters, as a single statement."""
    return with_shared_views((_FOLDER / f"{job}.sql").read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs."""
    views: dict[str, str] = {}

    def collect_views(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            view_path = _FOLDER / "shared" / f"{name}.sql"
            if name not in views and view_path.is_file():
                body = view_path.read_text(encoding="utf-8")
                collect_views(body)
                views[name] = body

    collect_views(query)
    if not views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
