"""DuckDB reference SQL that defines the named queries' expected results independently of Spark.

Each statement is stored next to its query's module as ``<query>.sql``. It reads source tables by
name and can include another of the library's statements as a subquery with ``{{its_name}}``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_expected_sql(query: Callable) -> str | None:
    """Return a named query's expanded reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        (subquery_path,) = _SQL_DIR.rglob(f"{match[1]}.sql")
        return f"(\n{_expand_sql_template(subquery_path)})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))
