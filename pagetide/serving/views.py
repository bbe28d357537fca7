"""Derived views over the serving tables, covering all pages, users and domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pagetide.functions.aggregates import (
    concat_ordered_lists,
    named_exprs,
    collect_sorted_list,
)
from pagetide.functions.clock import HOUR, period_number
from pagetide.operators.joins import skew_aware_join


def list_domains(pages: DataFrame) -> DataFrame:
    """Return the distinct domains in ``pages``."""
    return pages.select("domain").distinct()


def count_pages_by_domain(pages: DataFrame) -> DataFrame:
    """Return the ``number_of_pages`` for each domain."""
    return pages.groupBy("domain").agg(*named_exprs(number_of_pages="count(*)"))


def deduplicate_pages_by_id(pages: DataFrame) -> DataFrame:
    """Return one row per page id, with the number of rows sharing that id in ``candidates``.

    Page ids are only unique within a domain. On a collision, the domain that sorts last is kept.
    """
    return (
        pages.groupBy("id")
        .agg(
            *named_exprs(
                candidates="count(*)", page="max(struct(domain, url, title, namespace))"
            )
        )
        .selectExpr("id", "candidates", "page.*")
    )


def collect_page_lists(users: DataFrame) -> DataFrame:
    """Collect all ``pages_ids`` for each user ``id``, newest first."""
    return collect_page_list_chunks(users).groupBy("id").agg(merge_page_list_chunks())


def collect_page_list_chunks(users: DataFrame) -> DataFrame:
    """Collect page ids into one sorted chunk (``piece``) per user ``id`` and ``hour``.

    Bots have long page lists, so hourly chunks spread the sort across many tasks. A single task
    then only has to concatenate the sorted chunks, at eight bytes per page.
    """
    return users.groupBy("id", period_number("ingest_ts", HOUR).alias("hour")).agg(
        collect_sorted_list("page_id", ["ingest_ts"], ascending=False).alias("piece")
    )


def merge_page_list_chunks() -> Column:
    """Return the aggregate that merges ``collect_page_list_chunks`` output into ``pages_ids``."""
    return concat_ordered_lists("piece", ["hour"], ascending=False).alias("pages_ids")


def user_pages_with_details(users: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each row of ``users`` with the page details for its page id.

    ``users`` has no domain column, so when ``candidates`` is greater than one the details may
    belong to a page from another domain.
    """
    user_pages = users.selectExpr("id AS user_id", "ingest_ts", "page_id")
    page_details = deduplicate_pages_by_id(pages).withColumnRenamed("id", "page_id")
    return skew_aware_join(
        user_pages, page_details, ["page_id"], ["user_id", "ingest_ts"]
    ).selectExpr(
        *user_pages.columns,
        "coalesce(candidates, 0) AS candidates",
        "domain",
        "url",
        "title",
        "namespace",
    )
