"""Ingest, statistics and lookups over a feed of page-creation events, as Spark jobs.

Commands that return rows print them as JSON lines, or write them to --output. The exit status
is 1 if there was no row to print and 2 if an argument was invalid.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from pagetide import commands
from pagetide.functions.json_text import JSON_WRITE_OPTIONS
from pagetide.plans.catalog import QUERIES
from pagetide.serving.reads import parse_time
from pagetide.session import build_session
from pagetide.sources.exports import as_json
from pagetide.sources.topic import EARLIEST, NEWEST, StartPosition

_LOCATION_HELP = {
    "text": "folder of text files with the raw feed",
    "feed": "Parquet folder of feed lines",
    "topic": "Parquet folder of topic records, or kafka://HOST:PORT/TOPIC",
    "events": "folder of typed events by date",
    "archive": "Parquet folder of archived events",
    "requests": "Parquet folder of lookup requests",
    "tables": "folder under which the tables lie",
    "progress": "folder in which streams record how far they got",
    "data": "folder of input tables, each named <table>.parquet",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    try:
        rows = args.run(build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    return 0 if rows is None else _write_output(rows, args.output)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    layout = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "pagetide", description=__doc__, formatter_class=layout
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *locations: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        own = choices.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=layout
        )
        own.set_defaults(run=run)
        for location in locations:
            own.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return own

    command(commands.capture, "text", "feed")
    relay = command(commands.relay, "feed", "topic", "progress")
    repair = command(commands.repair, "feed", "topic")
    recover = command(commands.recover, "feed", "topic", "tables", "progress")
    ingest = command(commands.ingest, "topic", "tables", "progress")
    land = command(commands.land, "topic", "events", "progress")
    live = command(commands.live, "topic", "tables", "progress")
    live.add_argument("names", nargs="+", choices=commands.LIVE_TABLES)
    respond = command(commands.respond, "requests", "tables", "progress")
    migrate = command(commands.migrate, "topic", "tables")

    statistics = command(commands.statistics, "tables")
    catch_up = command(commands.catch_up, "tables")
    catch_up.add_argument(
        "--first-due", required=True, type=parse_time, help="the earliest run"
    )
    for batch_job in (statistics, catch_up):
        source = batch_job.add_mutually_exclusive_group(required=True)
        for location in ("topic", "events"):
            source.add_argument(f"--{location}", help=_LOCATION_HELP[location])
    all_stages = command(commands.all_stages, "feed", "tables")
    command(commands.backfill, "archive", "tables")
    command(commands.compact, "tables")

    read = command(commands.read, "tables")
    read.add_argument("what", choices=commands.READS)
    read.add_argument(
        "key", nargs="?", default="", help="the page id, user id or domain"
    )
    read.add_argument(
        "--start", help="for users: the start of the range; default midnight"
    )
    read.add_argument("--end", help="for users: the end of the range; default --as-of")
    query = command(commands.query, "data")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )

    for stream in (relay, ingest, land, live, respond):
        stream.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
    for consumer in (ingest, land, live):
        consumer.add_argument(
            "--start",
            type=start_position,
            default=EARLIEST,
            help="where to begin at first: earliest, newest, a UTC time, or offsets like 0=7,1=9",
        )
        consumer.add_argument(
            "--batch-size", type=int, help="files, or Kafka records, per batch"
        )
    for on_topic in (
        relay,
        repair,
        recover,
        ingest,
        land,
        live,
        migrate,
        statistics,
        catch_up,
    ):
        on_topic.add_argument(
            "--option",
            type=key_and_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="an option of Spark's source for the topic, such as kafka.security.protocol=SSL",
        )
    for timed in (statistics, catch_up, all_stages, recover, read):
        timed.add_argument(
            "--as-of",
            type=parse_time,
            default=datetime.now(timezone.utc),
            help="a UTC time like 2024-01-31T02:30:00Z; default now",
        )
    for answering in (all_stages, recover, read, query):
        answering.add_argument(
            "--output", help="new folder for the rows; use it for large results"
        )
    return parser


def start_position(text: str) -> StartPosition:
    """The value of ``--start``."""
    if text in (EARLIEST, NEWEST):
        return text
    if "=" in text:
        return {
            int(key): int(value) for key, value in map(key_and_value, text.split(","))
        }
    return parse_time(text)


def key_and_value(text: str) -> tuple[str, str]:
    """The two sides of ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def _write_output(rows: DataFrame, output: str | None) -> int:
    if output:
        rows.write.options(**JSON_WRITE_OPTIONS).json(output)
        return 0
    status = 1
    for row in as_json(rows).toLocalIterator():
        print(row.json)
        status = 0
    return status
