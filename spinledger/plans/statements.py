"""DuckDB SQL equivalents of the jobs, which query views named after the input tables.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. A
``-- uses: a, b`` directive includes other queries, or those in ``sql/shared``, as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_BATCH_SQL = Path(__file__).parent / "sql"


def duckdb_sql(job: Callable) -> str | None:
    """Return a job's full SQL query, or None for estimates and models with no exact equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _with_subqueries(path) if path.exists() else None


def _with_subqueries(path: Path) -> str:
    query = path.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{_with_subqueries(next(_BATCH_SQL.rglob(f'{name}.sql')))})"
        for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE)
        for name in dependencies.split(", ")
    ]
    if not ctes:
        return query
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n"
