"""Reference implementations of the queries in plain DuckDB SQL, used by the tests.

The SQL is not designed to scale. It reads views named after the input tables and assumes UTC.

- ``sql/<query>.sql`` defines the expected result of an exact query.
- ``sql/ground_truth`` defines the exact values used to validate the remaining queries.
- ``sql/parts`` holds shared subqueries, which the other files reference as ``{{part}}``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_sql_definition(name: str) -> str:
    """The self-contained SQL of a query, or of another file such as ``ground_truth/page_sizes``."""
    return expand_subqueries((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{part}}`` placeholder in ``sql`` with the corresponding shared subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({load_sql_definition('parts/' + match[1])})",
        sql,
    )
