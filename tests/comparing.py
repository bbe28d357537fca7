"""Helpers for normalizing and comparing Spark and DuckDB results."""

from __future__ import annotations

from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pagetide.sources.inputs import INPUT_SCHEMAS, input_path


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first as in Spark."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=_nulls_first_key,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, including duplicates and column order but ignoring row order."""
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    return f"{value:.12g}" if isinstance(value, float) else value


def _nulls_first_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return True, [_nulls_first_key(item) for item in value]
    return value is not None, value
