"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import json
from argparse import Namespace
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide import end_to_end
from pagetide.analytics.estimates import CREATOR_SKETCHES
from pagetide.plans.catalog import QUERIES
from pagetide.quality.repair import republish_missing
from pagetide.schemas import FEED_LINES, LOOKUP_REQUESTS, PAGE_EVENTS
from pagetide.serving import reads, views
from pagetide.serving.migration import migrate_users
from pagetide.serving.tables import PAGES, SERVING_TABLES, USERS
from pagetide.sources.captures import import_captures
from pagetide.sources.inputs import read_parquet, stream_parquet
from pagetide.sources.topic import Topic, open_topic
from pagetide.statistics import backfill as history
from pagetide.statistics import refresh
from pagetide.statistics.tables import (
    BOT_PAGES,
    BUSIEST_USERS,
    HOURLY_PAGES,
    STATISTICS,
)
from pagetide.statistics.windows import Windows
from pagetide.streaming import (
    bursts,
    counters,
    dedupe,
    domain_counts,
    profiles,
    talk_pages,
)
from pagetide.streaming.ingest import run_ingest
from pagetide.streaming.landing import read_landed, start_landing
from pagetide.streaming.relay import start_relay
from pagetide.streaming.responses import RESPONSES, ResponseCache, start_response_stream
from pagetide.streaming.runner import StreamRunner, await_queries

_OFFSET_BITS = 48


def _start_domain_counts(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Start the domain count stream, seeded on first start with any pages already ingested."""
    existing_pages = PAGES.spec.create(records.sparkSession, location).read()
    return domain_counts.start_domain_counts(records, existing_pages, location, runner)


def _start_talk_page_pairs(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Start the talk page matching stream, deriving record ids from partition and offset."""
    record_id_sql = (
        f"shiftleft(record_partition, {_OFFSET_BITS}) + record_offset AS record_id"
    )
    return talk_pages.start_talk_page_pairs(
        records.selectExpr("*", record_id_sql), location, runner
    )


LIVE_TABLES = {
    spec.name: (spec, start_fn)
    for spec, start_fn in (
        (counters.LIVE_HOURLY_PAGES, counters.start_hourly_pages),
        (counters.LIVE_BOT_PAGES, counters.start_bot_windows),
        (counters.LIVE_TOP_USERS, counters.start_top_users),
        (dedupe.DISTINCT_EVENTS, dedupe.start_dedupe),
        (profiles.USER_PROFILES, profiles.start_profiles),
        (bursts.BURST_ALERTS, bursts.start_burst_alerts),
        (domain_counts.DOMAIN_PAGE_COUNTS, _start_domain_counts),
        (talk_pages.TALK_PAGE_PAIRS, _start_talk_page_pairs),
    )
}

# Maps each lookup name to its source table and query function.
READS = {
    "page": (PAGES, lambda df, args: reads.page_by_id(df, args.key)),
    "user": (USERS, lambda df, args: reads.pages_by_user(df, args.key)),
    "domain": (PAGES, lambda df, args: reads.count_pages_for_domain(df, args.key)),
    "domains": (PAGES, lambda df, args: views.list_domains(df)),
    "users": (
        USERS,
        lambda df, args: reads.users_in_range(df, args.start, args.end, args.as_of),
    ),
    "hourly-stats": (
        HOURLY_PAGES,
        lambda df, args: reads.read_created_pages_stats(df, args.as_of),
    ),
    "bot-stats": (BOT_PAGES, lambda df, args: reads.read_domains_stats(df, args.as_of)),
    "top-users": (
        BUSIEST_USERS,
        lambda df, args: reads.read_users_stats(df, args.as_of),
    ),
}


def capture(spark: SparkSession, args: Namespace) -> None:
    """Import new text captures of the feed, one file per connection, into the feed directory."""
    import_captures(spark, args.text, args.feed)


def relay(spark: SparkSession, args: Namespace) -> None:
    """Publish JSON payloads from the feed's data lines to the topic; quarantine invalid ones."""
    lines = stream_parquet(spark, args.feed, FEED_LINES)
    await_queries(
        start_relay(lines, _open_topic_from_args(spark, args), _build_runner(args))
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Republish feed events missing from the topic and print the count. Stop the relay first."""
    missing = republish_missing(
        read_parquet(spark, args.feed, FEED_LINES), _open_topic_from_args(spark, args)
    )
    print(json.dumps({"republished": missing.count()}))


def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair the topic, update all tables, and report recovered events per domain."""
    lines = read_parquet(spark, args.feed, FEED_LINES)
    topic = _open_topic_from_args(spark, args)
    return end_to_end.recover(
        lines, topic, args.tables, StreamRunner(args.progress), args.as_of
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the users and pages tables, and print each one's skipped count."""
    print(
        json.dumps(
            {
                "skipped": run_ingest(
                    _stream_records(spark, args), args.tables, _build_runner(args)
                )
            }
        )
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into typed events partitioned by date, so statistics avoid a replay."""
    await_queries(
        start_landing(_stream_records(spark, args), args.events, _build_runner(args))
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from the topic into the named live tables."""
    records = _stream_records(spark, args)
    start_fns = (
        start_fn for name, (_, start_fn) in LIVE_TABLES.items() if name in args.names
    )
    await_queries(
        *(start_fn(records, args.tables, _build_runner(args)) for start_fn in start_fns)
    )


def respond(spark: SparkSession, args: Namespace) -> None:
    """Serve streamed lookup requests from the serving tables and write to the responses table."""
    requests = stream_parquet(spark, args.requests, LOOKUP_REQUESTS)
    readers = (partial(table.read, spark, args.tables) for table in (PAGES, USERS))
    with closing(ResponseCache(*readers)) as cache:
        await_queries(
            start_response_stream(requests, cache, args.tables, _build_runner(args))
        )


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the users table keyed by user, domain and page, backfilling from the topic."""
    users, pages = (table.read(spark, args.tables) for table in (USERS, PAGES))
    migrate_users(users, pages, _open_topic_from_args(spark, args).read(), args.tables)


def statistics(spark: SparkSession, args: Namespace) -> None:
    """Write the three statistics tables for the last six full hours. Schedule this hourly."""
    events = _read_events(spark, args, Windows.of_run(args.as_of))
    refresh.run_statistics(events, args.tables, args.as_of)


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process all hourly runs missed since the last completed one, and print the run count."""
    events = _read_events(spark, args, Windows.of_runs(args.first_due, args.as_of))
    print(
        json.dumps(
            {"runs": refresh.catch_up(events, args.tables, args.first_due, args.as_of)}
        )
    )


def all_stages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run relay, ingest and statistics on new feed data, and report on each domain."""
    lines = stream_parquet(spark, args.feed, FEED_LINES)
    return end_to_end.run_all_stages(lines, args.tables, args.as_of)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill all three statistics for every hour of an archive into tables keyed by date."""
    archive = read_parquet(spark, args.archive, PAGE_EVENTS)
    history.backfill_hourly_pages(archive, args.tables)
    history.backfill_bot_windows(archive, args.tables)
    history.backfill_top_users(archive, args.tables)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table for faster reads, and print the superseded paths."""
    specs = [
        *(table.spec for table in (*SERVING_TABLES, *STATISTICS)),
        *(spec for spec, _ in LIVE_TABLES.values()),
        *history.HISTORY_TABLES,
        CREATOR_SKETCHES,
        RESPONSES,
    ]
    for spec in specs:
        if spec.exists(spark, args.tables):
            table = spec.open(spark, args.tables)
            table.compact()
            for path in table.commits.superseded():
                print(path)


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a single lookup against the serving or statistics tables."""
    table, query_fn = READS[args.what]
    return query_fn(table.read(spark, args.tables), args)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a directory of input tables."""
    return QUERIES[args.name](spark, args.data)


def _build_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.progress, args.every)


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, **dict(args.option))


def _stream_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic_from_args(spark, args).stream(
        args.start, args.batch_size, args.progress
    )


def _read_events(spark: SparkSession, args: Namespace, windows: Windows) -> DataFrame:
    if args.events:
        return read_landed(spark, args.events, windows.span)
    return _open_topic_from_args(spark, args).read()
