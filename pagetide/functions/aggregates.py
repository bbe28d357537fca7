"""Deterministic aggregates whose results do not depend on input row order.

Values and sort keys may be column names or arbitrary SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, flatten


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def latest_non_null_entry(value: str, order_by: Sequence[str]) -> Column:
    """Return the last non-null ``value`` with its sort keys, breaking ties by greatest value.

    The result is a struct with a ``value`` field and can be re-aggregated with ``max``.
    """
    return expr(
        f"max(IF({value} IS NULL, NULL, {_sortable_struct_sql(value, order_by)}))"
    )


def latest_non_null(value: str, order_by: Sequence[str]) -> Column:
    """Return the last non-null ``value`` when sorted by ``order_by``, or null if there is none."""
    return latest_non_null_entry(value, order_by)["value"]


def collect_sorted_list(
    value: str, order_by: Sequence[str], ascending: bool = True, where: str = "true"
) -> Column:
    """Collect values matching ``where``, sorted by ``order_by``, keeping nulls and duplicates."""
    entries = (
        f"collect_list(IF({where}, {_sortable_struct_sql(value, order_by)}, NULL))"
    )
    return expr(f"sort_array({entries}, {ascending}).value")


def concat_ordered_lists(
    lists: str, order_by: Sequence[str], ascending: bool = True
) -> Column:
    """Concatenate the group's lists, ordered by ``order_by``.

    Use this to merge partial ``collect_sorted_list`` results built across many tasks, so the
    final task neither sorts the individual items nor holds their sort keys.
    """
    return flatten(collect_sorted_list(lists, order_by, ascending))


def _sortable_struct_sql(value: str, order_by: Sequence[str]) -> str:
    return f"struct({', '.join(order_by)}, {value} AS value)"
