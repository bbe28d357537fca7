"""Point-in-time lookups against the serving tables, as of each request's timestamp.

This reconstructs the responses that callers received during ingestion without rerunning it:
each key in the two tables is treated as a change at the time of its first record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.parsing import parse_signed_integer
from pagetide.operators.timelines import totals_as_of
from pagetide.schemas import RECORD_ORDER
from pagetide.serving.lookups import LookupResponses, parse_lookup_key, status_sql
from pagetide.workspace import materialize

# Stored rows have a null time and are treated as older than every topic record.
_FIRST_SEEN = "IF(count(time) = count(*), min(time), NULL)"


def replay_lookups(
    requests: DataFrame, records: DataFrame, users: DataFrame, pages: DataFrame
) -> DataFrame:
    """Replay each request against the stored tables and the ``records`` ingested by its time.

    User and domain lookups return ``number_of_pages``. Page lookups return the ``domain`` that
    sorts last and the page's latest non-null ``title`` in that domain.
    """
    flattened = flatten_events(
        records, "user_id", "page_id", "domain", "page_title", *RECORD_ORDER
    )
    events = materialize(
        flattened.withColumn("page_id", parse_signed_integer("page_id"))
    )
    user_writes = users.selectExpr("id", "ingest_ts", "NULL AS time").union(
        filter_not_null(events, "user_id").selectExpr(
            "user_id", "ingest_ts", "ingest_ts"
        )
    )
    page_writes = pages.selectExpr(
        "id", "domain", "title", "NULL AS place", "NULL AS time"
    ).union(
        filter_not_null(events, "page_id", "domain").select(
            "page_id", "domain", "page_title", struct(*RECORD_ORDER), "ingest_ts"
        )
    )
    # max() over this struct picks the domain that sorts last, then its latest non-null title.
    page_expr = "struct(domain, title IS NOT NULL AS titled, place, title) AS page"
    changes = (
        _get_new_key_increments(user_writes, "user", "id", "ingest_ts")
        .union(_get_new_key_increments(page_writes, "domain", "domain", "id"))
        .unionByName(
            page_writes.selectExpr(
                "'page' AS endpoint", "string(id) AS key", "time", page_expr
            ),
            allowMissingColumns=True,
        )
    )
    responses = totals_as_of(
        _with_lookup_key(requests),
        changes,
        ["endpoint", "key"],
        number_of_pages="sum",
        page="max",
    )
    status = status_sql("coalesce(page.domain, string(number_of_pages))")
    return responses.selectExpr(
        "request_id", status, "number_of_pages", "page.domain", "page.title"
    )


def _get_new_key_increments(
    writes: DataFrame, endpoint: str, key_col: str, subkey_col: str
) -> DataFrame:
    """Emit a page count increment for ``key_col`` when each ``subkey_col`` is first seen for it."""
    first_seen = writes.groupBy(key_col, subkey_col).agg(*named_exprs(time=_FIRST_SEEN))
    return first_seen.selectExpr(
        f"'{endpoint}' AS endpoint",
        f"string({key_col}) AS key",
        "time",
        "1L AS number_of_pages",
    )


def _with_lookup_key(requests: DataFrame) -> DataFrame:
    """Add the lookup key as a string. Unknown endpoints get a key that never matches."""
    key = lit("")
    for endpoint in LookupResponses._fields:
        endpoint_key = parse_lookup_key(endpoint).cast("string")
        key = when(col("endpoint") == endpoint, endpoint_key).otherwise(key)
    return requests.select(
        "request_id", "endpoint", key.alias("key"), *named_exprs(time="requested_at")
    )
