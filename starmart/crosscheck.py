"""Reference SQL for cross-checking query results against a second engine.

Each query's SQL file is named after the query and stored in the ``sql`` folder next to its module.
The SQL targets DuckDB, reads the source tables as views, and may use the relations defined in
``shared_relations.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS = Path(__file__).with_name("shared_relations.sql")


def crosscheck_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    shared_sql, query_sql = (
        file.read_text(encoding="utf-8") for file in (_SHARED_RELATIONS, path)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
