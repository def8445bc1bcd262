"""Load the DuckDB SQL statements that define the plans' expected results.

Statements reference the declared tables by name. An optional first line, ``-- uses: a, b``,
declares dependencies on shared views in the ``views`` directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")
_USES_PREFIX = "-- uses:"


def sql_file(plan: Callable) -> Path:
    """Return the path to ``<plan name>.sql`` next to the plan's module. The file may not exist."""
    return Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")


def equivalent_sql(plan: Callable) -> str:
    """Return a plan's executable SQL statement, with its view dependencies included as CTEs."""
    statement = sql_file(plan).read_text(encoding="utf-8")
    views: dict[str, str] = {}
    _add_views(statement, views)
    if not views:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view_sql})" for name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _add_views(statement: str, views: dict[str, str]) -> None:
    first_line = statement.partition("\n")[0]
    if not first_line.startswith(_USES_PREFIX):
        return
    for name in map(str.strip, first_line.removeprefix(_USES_PREFIX).split(",")):
        if name not in views:
            view_sql = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            _add_views(view_sql, views)
            views[name] = view_sql
