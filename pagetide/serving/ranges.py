"""Reports on the users who created pages within requested time ranges.

A request's ``start_arg`` and ``end_arg`` are UTC timestamps like ``2024-01-25T09:00:00Z``, and
both bounds are inclusive. The start defaults to midnight on the day of the request, and the end
defaults to the request time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    sequence,
    when,
)

from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import DAY, MINUTE, floor_divide, to_micros, period_start
from pagetide.functions.parsing import parse_time_argument
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.ranking import add_row_numbers
from pagetide.serving.lookups import INVALID, OK

_BUCKETS_PER_RANGE = 16


def parse_range_requests(requests: DataFrame) -> DataFrame:
    """Select ``users`` requests and add ``range_start`` and ``range_end``, each null if invalid."""

    def parse_bound(arg_col: str, default: Column) -> Column:
        return when(expr(f"{arg_col} != ''"), parse_time_argument(arg_col)).otherwise(
            default
        )

    return requests.filter("endpoint = 'users'").withColumns(
        {
            "range_start": parse_bound("start_arg", period_start("requested_at", DAY)),
            "range_end": parse_bound("end_arg", col("requested_at")),
        }
    )


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the ``users`` requests with an invalid start or end."""
    ranges = parse_range_requests(requests)
    return ranges.filter("range_start IS NULL OR range_end IS NULL").selectExpr(
        *requests.columns
    )


def report_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Rank users (id and name) by page count per request. An invalid request gets one 422 row."""
    counts = _rank_page_counts(requests, users, "id", "name")
    responses = counts.selectExpr(
        "request_id", f"{OK} AS status", "* EXCEPT (request_id)"
    )
    rejected = filter_invalid_requests(requests).selectExpr(
        "request_id", f"{INVALID} AS status"
    )
    return responses.unionByName(rejected, allowMissingColumns=True)


def report_users_by_page(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Count rows by user and page for each valid request, which exposes duplicate pages."""
    return _rank_page_counts(requests, users, "id", "name", "page_id")


def _rank_page_counts(
    requests: DataFrame, users: DataFrame, *group_cols: str
) -> DataFrame:
    ranges = parse_range_requests(requests).filter("range_start <= range_end")
    counts = (
        _bucketed_range_join(users, ranges)
        .groupBy("request_id", *group_cols)
        .agg(*named_exprs(number_of_pages="count(*)"))
    )
    order_by = [desc("number_of_pages"), *map(asc_nulls_last, group_cols)]
    return add_row_numbers(counts, ["request_id"], order_by).selectExpr(
        "request_id",
        "int(list_position) AS list_position",
        *group_cols,
        "number_of_pages",
    )


def _bucketed_range_join(users: DataFrame, ranges: DataFrame) -> DataFrame:
    """Run the range join as an equi-join on time buckets.

    The bucket width is a fixed fraction of the mean range length, so the exploded row count is
    bounded by a constant multiple of the number of ranges, even if some are very long.
    """
    bounds = ranges.selectExpr(
        "request_id",
        "unix_micros(range_start) AS start_us",
        "unix_micros(range_end) AS end_us",
    )
    min_start_us, max_end_us, mean_length_us = (
        int(value or 0)
        for value in bounds.selectExpr(
            "min(start_us)", "max(end_us)", "avg(end_us - start_us)"
        ).first()
    )
    width_us = max(to_micros(MINUTE), mean_length_us // _BUCKETS_PER_RANGE)
    buckets = sequence(
        floor_divide("start_us", width_us), floor_divide("end_us", width_us)
    )
    candidates = users.filter(
        f"ingest_ts BETWEEN timestamp_micros({min_start_us}) AND timestamp_micros({max_end_us})"
    ).withColumn("bucket", floor_divide("unix_micros(ingest_ts)", width_us))
    return skew_aware_join(
        candidates,
        bounds.withColumn("bucket", explode(buckets)),
        on=["bucket"],
        spread_by=["id", "ingest_ts"],
        how="inner",
    ).filter("unix_micros(ingest_ts) BETWEEN start_us AND end_us")
