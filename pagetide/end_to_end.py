"""End-to-end pipeline: feed, topic, serving tables, statistics and report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from pagetide.functions.aggregates import named_exprs
from pagetide.quality.gaps import count_offset_anomalies
from pagetide.quality.repair import republish_missing
from pagetide.serving.tables import PAGES
from pagetide.sources.topic import FolderTopic, Topic
from pagetide.statistics.refresh import run_statistics
from pagetide.statistics.summaries import domain_report
from pagetide.streaming.ingest import run_ingest
from pagetide.streaming.relay import start_relay
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import run_concurrently

_RECONCILIATION_COLUMNS = {
    "pages": "number_of_pages",
    "created": "created_pages",
    "bots": "created_by_bots",
}


def run_all_stages(lines: DataFrame, location: str, as_of: datetime) -> DataFrame:
    """Run every stage on new ``lines`` from a streaming feed and return a per-domain report.

    The topic, streaming checkpoints and all tables are stored under ``location``, so the next
    run resumes where this one stopped.
    """
    topic = FolderTopic(lines.sparkSession, f"{location}/topic")
    runner = StreamRunner(f"{location}/progress")
    await_queries(start_relay(lines, topic, runner))
    report, _ = _refresh_tables(topic, location, runner, as_of, topic.read())
    return report.filter("number_of_pages > 0")


def recover(
    lines: DataFrame, topic: Topic, location: str, runner: StreamRunner, as_of: datetime
) -> DataFrame:
    """Recover dropped events and report per-domain counts before and after the repair.

    Refreshes the tables, republishes events in ``lines`` that are missing from ``topic``, then
    refreshes again. The second refresh processes only the appended records: ingestion resumes
    from its checkpoint, and the statistics reuse the events parsed in the first refresh.
    Recovery is idempotent.
    """
    snapshot = topic.snapshot()
    report_before, counted = _refresh_tables(
        topic, location, runner, as_of, snapshot.records
    )
    recovered = republish_missing(lines, topic)
    appended = snapshot.read_later()
    if any(count_offset_anomalies(appended, earlier=snapshot.records)):
        raise RuntimeError(
            "The repair skipped or repeated offsets; is another writer at work?"
        )
    report_after, _ = _refresh_tables(topic, location, runner, as_of, appended, counted)

    counts = recovered.groupBy("domain").agg(*named_exprs(recovered="count(*)"))
    for phase, report in (("before", report_before), ("after", report_after)):
        alias_exprs = (
            f"{column} AS {name}_{phase}"
            for name, column in _RECONCILIATION_COLUMNS.items()
        )
        counts = counts.join(
            report.selectExpr("domain", *alias_exprs), "domain", "full"
        )
    count_cols = [
        "recovered",
        *(
            f"{name}_{suffix}"
            for name in _RECONCILIATION_COLUMNS
            for suffix in ("before", "after")
        ),
    ]
    counted = f"domain IS NOT NULL AND greatest({', '.join(count_cols)}) > 0"
    return counts.select("domain", *count_cols).fillna(0).filter(counted)


def _refresh_tables(
    topic: Topic,
    location: str,
    runner: StreamRunner,
    as_of: datetime,
    records: DataFrame,
    previous_events: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest the topic while computing statistics over ``records`` and ``previous_events``.

    Returns the domain report for the refreshed tables and all events counted so far.
    """
    _, counted_events = run_concurrently(
        topic.spark,
        lambda: run_ingest(topic.stream(progress=runner.progress), location, runner),
        lambda: run_statistics(records, location, as_of, previous_events),
    )
    return (
        domain_report(PAGES.read(topic.spark, location), location, as_of),
        counted_events,
    )
