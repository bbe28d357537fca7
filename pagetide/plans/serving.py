"""Serving-layer jobs: lookups, reports and exports from the stored tables."""

from __future__ import annotations

import logging
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from pagetide.serving import lookups, ranges, replay, reports, views
from pagetide.sources.exports import JsonExport, export_json
from pagetide.sources.inputs import read_input, stream_input
from pagetide.streaming.responses import RESPONSES, ResponseCache, start_response_stream
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import create_scratch_folder

log = logging.getLogger(__name__)


def lookup_page_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, title and namespace for each page lookup."""
    return lookups.answer_page_lookups(
        *_read(spark, data_dir, "lookup_requests", "stored_pages")
    )


def lookup_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's page IDs, newest first, for each user lookup."""
    return lookups.answer_user_lookups(
        *_read(spark, data_dir, "lookup_requests", "stored_users")
    )


def lookup_domain_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count for each domain lookup."""
    return lookups.answer_domain_lookups(
        *_read(spark, data_dir, "lookup_requests", "stored_pages")
    )


def answer_lookups_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lookup requests and respond to each once with a status and a JSON body."""
    scratch_dir = create_scratch_folder(spark)
    requests = stream_input(spark, data_dir, "lookup_requests")
    pages, users = _read(spark, data_dir, "stored_pages", "stored_users")
    with closing(ResponseCache(lambda: pages, lambda: users)) as cache:
        await_queries(
            start_response_stream(
                requests, cache, scratch_dir, StreamRunner(f"{scratch_dir}/progress")
            )
        )
    return RESPONSES.open(spark, scratch_dir).read()


def replay_lookups_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each lookup against the state of the serving tables as of its request time."""
    tables = ("lookup_requests", "topic_records", "stored_users", "stored_pages")
    return replay.replay_lookups(*_read(spark, data_dir, *tables))


def list_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct domains in the pages table as JSON Lines."""
    return _export_to_scratch(
        views.list_domains(read_input(spark, data_dir, "stored_pages"))
    )


def count_pages_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored pages per domain."""
    return views.count_pages_by_domain(read_input(spark, data_dir, "stored_pages"))


def user_pages_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each user's pages with the details returned by a lookup by page ID."""
    return views.user_pages_with_details(
        *_read(spark, data_dir, "stored_users", "stored_pages")
    )


def export_user_page_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's page list as one JSON line and return the written lines."""
    export = JsonExport(spark, create_scratch_folder(spark))
    export.replace(
        views.collect_page_lists(read_input(spark, data_dir, "stored_users"))
    )
    # Lines can be very long, so count commas: {"id":7,"pages_ids":[31,null]} has one per page.
    return export.lines().selectExpr(
        "bigint(split_part(substring_index(value, ',', 1), ':', 2)) AS id",
        "bigint(octet_length(value) - octet_length(replace(value, ','))) AS number_of_pages",
        "value AS body",
    )


def report_users_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export page creation counts per user for each requested time range."""
    tables = _read(spark, data_dir, "report_requests", "stored_users")
    return _export_to_scratch(ranges.report_users(*tables))


def report_users_in_range_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by user and page for each requested time range, exposing duplicate pages."""
    requests, users = _read(spark, data_dir, "report_requests", "stored_users")
    scratch_dir = create_scratch_folder(spark)
    rejected_count = export_json(
        ranges.filter_invalid_requests(requests), scratch_dir
    ).count()
    if rejected_count:
        log.warning(
            "%d requests were rejected for an invalid date; see %s",
            rejected_count,
            scratch_dir,
        )
    return ranges.report_users_by_page(requests, users)


def report_bot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export responses to requests for bot-created page counts over the last six hours."""
    tables = _read(spark, data_dir, "report_requests", "stats_domains")
    return _export_to_scratch(reports.report_bot_stats(*tables))


def report_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export responses to requests for page counts per domain over the last six hours."""
    tables = _read(spark, data_dir, "report_requests", "stats_created_pages")
    return _export_to_scratch(reports.report_hourly_stats(*tables))


def report_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export responses to requests for the top users over the last six hours."""
    tables = _read(spark, data_dir, "report_requests", "stats_users")
    return _export_to_scratch(reports.report_top_users(*tables))


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def _export_to_scratch(df: DataFrame) -> DataFrame:
    return export_json(df, create_scratch_folder(df.sparkSession))
