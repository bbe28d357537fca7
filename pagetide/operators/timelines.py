"""As-of joins: point-in-time aggregates over each key's change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import MINUTE, period_number


def totals_as_of(
    queries: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    period: timedelta = 10 * MINUTE,
    **aggregations: str,
) -> DataFrame:
    """Add to ``queries`` the aggregates of their key's ``changes`` at or before their ``time``.

    ``aggregations`` maps columns of ``changes`` to ``sum``, ``min`` or ``max``. Changes with a null
    ``time`` sort before all others. An aggregate is null if there are no preceding changes.

    Queries and changes are unioned into one timeline to avoid a pairwise join. Hot keys are
    sorted one ``period`` at a time, each starting from the aggregates of all earlier periods.
    """
    keys_sql = ", ".join(key_cols)
    agg_exprs = named_exprs(
        **{name: f"{func}({name})" for name, func in aggregations.items()}
    )

    def build_window_exprs(window: str) -> list[str]:
        return [
            f"{func}({name}) OVER ({window}) AS {name}"
            for name, func in aggregations.items()
        ]

    timeline = (
        queries.selectExpr("*", "true AS _asks")
        .unionByName(
            changes.groupBy(*key_cols, "time").agg(*agg_exprs), allowMissingColumns=True
        )
        .withColumn("_period", period_number("time", period))
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_periods_window = f"PARTITION BY {keys_sql} ORDER BY _period {preceding_frame}"
    period_totals = timeline.groupBy(*key_cols, "_period").agg(*agg_exprs)
    # Opening totals have a null time, so they sort first within their period.
    opening_totals = period_totals.selectExpr(
        *key_cols, "_period", *build_window_exprs(prior_periods_window)
    )
    running_window = f"PARTITION BY {keys_sql}, _period ORDER BY time, _asks ROWS UNBOUNDED PRECEDING"
    return (
        timeline.unionByName(opening_totals, allowMissingColumns=True)
        .selectExpr(*queries.columns, "_asks", *build_window_exprs(running_window))
        .filter("_asks")
        .drop("_asks")
    )
