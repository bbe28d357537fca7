"""Migration of the users table to a primary key that avoids collisions between pages.

``users`` is keyed by user and ingest time, so it keeps only one of a user's pages with the same
timestamp. It also has no domain column. The new table has one row per user, domain and page,
and backfills the overwritten pages from the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide import schemas
from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import latest_non_null_entry, named_exprs
from pagetide.functions.parsing import parse_signed_integer
from pagetide.operators.joins import skew_aware_join
from pagetide.sources.table import Table, TableSpec
from pagetide.workspace import materialize, scratch_scope

USER_PAGES = TableSpec(
    "user_pages",
    {
        "user_id": "bigint",
        "domain": "string",
        "page_id": "bigint",
        "name": "string",
        "first_ingest_ts": "timestamp",
        "was_stored": "boolean",
    },
    ("user_id", "domain", "page_id"),
)
QUARANTINED_USERS = TableSpec("quarantined_users", schemas.USERS)


def migrate_users(
    users: DataFrame, pages: DataFrame, records: DataFrame, location: str
) -> Table:
    """Write ``USER_PAGES`` from the stored ``users`` and the topic's ``records``.

    Each stored row takes its domain from the topic records for the same user and page, falling
    back to the domain in ``pages`` for that page id. A missing or ambiguous domain is null.
    Rows without a page id go to ``QUARANTINED_USERS``. The new table is written only if the
    migrated and quarantined row counts reconcile with ``users``, which is left unchanged.
    """
    spark = users.sparkSession
    table = USER_PAGES.create(spark, location)
    quarantine = QUARANTINED_USERS.create(spark, location)
    quarantine.replace(users.filter("page_id IS NULL"))
    with scratch_scope():
        topic_entries = materialize(_aggregate_topic_entries(records))
        entries = topic_entries.unionByName(
            _aggregate_stored_entries(users, pages, topic_entries)
        )
        merged = materialize(
            entries.groupBy(*USER_PAGES.key).agg(
                *named_exprs(
                    name="max(latest_name).value",
                    first_ingest_ts="min(first_ingest_ts)",
                    stored_rows="sum(stored_rows)",
                )
            )
        )
        (migrated_count,) = merged.selectExpr("coalesce(sum(stored_rows), 0)").first()
        if missing_count := users.count() - migrated_count - quarantine.read().count():
            raise RuntimeError(
                f"{missing_count} stored rows were neither migrated nor quarantined."
            )
        table.replace(merged.selectExpr("*", "stored_rows > 0 AS was_stored"))
    return table


def _aggregate_topic_entries(records: DataFrame) -> DataFrame:
    events = flatten_events(records, *USER_PAGES.key, "user_name", "ingest_ts")
    valid_events = filter_not_null(
        events.withColumn("page_id", parse_signed_integer("page_id")), *USER_PAGES.key
    )
    return valid_events.groupBy(*USER_PAGES.key).agg(
        latest_non_null_entry("user_name", ["ingest_ts"]).alias("latest_name"),
        *named_exprs(first_ingest_ts="min(ingest_ts)", stored_rows="0L"),
    )


def _aggregate_stored_entries(
    users: DataFrame, pages: DataFrame, topic_entries: DataFrame
) -> DataFrame:
    """Aggregate the stored rows to one per user and page, then resolve each row's domain."""
    user_pages = (
        filter_not_null(users, "page_id")
        .groupBy(*named_exprs(user_id="id"), "page_id")
        .agg(
            latest_non_null_entry("name", ["ingest_ts"]).alias("latest_name"),
            *named_exprs(first_ingest_ts="min(ingest_ts)", stored_rows="count(*)"),
        )
    )
    # An ambiguous match gives a struct with a null domain; no match gives a null struct.
    domain_expr = "struct(IF(min(domain) = max(domain), min(domain), NULL) AS domain)"
    topic_domains = topic_entries.groupBy("user_id", "page_id").agg(
        *named_exprs(by_topic=domain_expr)
    )
    page_domains = pages.groupBy(*named_exprs(page_id="id")).agg(
        *named_exprs(by_pages=domain_expr)
    )
    joined = materialize(user_pages.join(topic_domains, ["user_id", "page_id"], "left"))
    return skew_aware_join(joined, page_domains, ["page_id"], ["user_id"]).selectExpr(
        *user_pages.columns, "coalesce(by_topic, by_pages).domain AS domain"
    )
