"""Plain SQL equivalents of the queries, used to cross-check results with a second engine.

Each statement is stored under the query's name in its package's `sql` folder. It targets DuckDB, with
views named after the tables. An `-- include: package/name` directive expands to the common table
expressions in that package's file, so logic shared by several statements is defined once.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE = re.compile(r"^-- include: (\w+)/(\w+)$", re.MULTILINE)


def load_plain_sql(query: Callable) -> str | None:
    """Load the SQL equivalent of `query`, or return None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    package_root = Path(__file__).parent
    sql = path.read_text(encoding="utf-8").strip()
    return _INCLUDE.sub(
        lambda match: _expand_includes(
            package_root / match[1] / "sql" / f"{match[2]}.sql"
        ),
        sql,
    )
