"""Serving table checks for missing or stale rows, key collisions and ambiguous IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.parsing import parse_signed_integer
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.merges import latest_by_key
from pagetide.schemas import RECORD_ORDER
from pagetide.serving.tables import PAGES, project_pages

_PAGE_VALUE_COLUMNS = ("url", "title", "namespace")


def reconcile_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare each page produced by replaying ``records`` with the stored ``pages`` table.

    ``status`` is ``missing``, ``stale`` or ``current``, and ``changed`` lists the stale columns.
    """
    updates = project_pages(
        flatten_events(records, *PAGES.columns, *RECORD_ORDER), *RECORD_ORDER
    )
    replayed = latest_by_key(
        filter_not_null(updates, *PAGES.key), PAGES.key, RECORD_ORDER, skip_nulls=True
    )
    stored = pages.selectExpr(
        *PAGES.key, f"struct({', '.join(_PAGE_VALUE_COLUMNS)}) AS stored"
    )
    column_diffs_sql = ", ".join(
        f"IF({name} IS NULL OR {name} <=> stored.{name}, NULL, '{name}')"
        for name in _PAGE_VALUE_COLUMNS
    )
    changed_sql = (
        f"IF(stored IS NULL, array(), array_compact(array({column_diffs_sql})))"
    )
    status_sql = f"""CASE WHEN stored IS NULL THEN 'missing'
                      WHEN size({changed_sql}) > 0 THEN 'stale'
                      ELSE 'current' END"""
    return replayed.join(stored, list(PAGES.key), "left").select(
        *PAGES.key, *named_exprs(status=status_sql, changed=changed_sql)
    )


def user_key_collisions(records: DataFrame) -> DataFrame:
    """Find pages overwritten in ``users`` by records with the same user ID and ingest time."""
    updates = flatten_events(records, "user_id", "page_id", *RECORD_ORDER).select(
        *named_exprs(id="user_id"),
        parse_signed_integer("page_id").alias("page_id"),
        *RECORD_ORDER,
    )
    page_stats = (
        filter_not_null(updates, "id", "page_id")
        .groupBy("id", "ingest_ts", "page_id")
        .agg(
            *named_exprs(
                records="count(*)",
                position="max(struct(record_partition, record_offset))",
            )
        )
    )
    return (
        page_stats.groupBy("id", "ingest_ts")
        .agg(
            *named_exprs(
                records="sum(records)",
                kept_page_id="max_by(page_id, position)",
                page_ids="collect_list(page_id)",
            )
        )
        .filter("size(page_ids) > 1")
        .selectExpr(
            "* EXCEPT (page_ids)",
            "sort_array(array_remove(page_ids, kept_page_id)) AS lost_page_ids",
        )
    )


def ambiguous_page_ids(pages: DataFrame) -> DataFrame:
    """Find pages that a lookup by ID never returns because a later-sorting domain shares the ID."""
    duplicate_ids = (
        pages.groupBy("id")
        .agg(*named_exprs(answering_domain="max(domain)", domains="count(*)"))
        .filter("domains > 1")
    )
    page_titles = pages.select("id", "domain", "title")
    return skew_aware_join(
        page_titles, duplicate_ids, ["id"], ["domain"], "inner"
    ).filter("domain != answering_domain")
