"""Hourly batch job that refreshes the statistics tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetide.events.creations import flatten_events, is_encoded
from pagetide.events.prefilter import prefilter_by_time_range
from pagetide.functions.clock import HOUR, as_utc, to_epoch_hour
from pagetide.sources.folders import Folder
from pagetide.statistics.tables import BUSIEST_USERS, STATISTICS, Statistic
from pagetide.statistics.windows import Windows
from pagetide.workspace import materialize, run_concurrently

_FINISHED_RUNS = "_finished_runs"
_RUN_NAME_FORMAT = "%Y-%m-%dT%H"


def run_statistics(
    events: DataFrame, location: str, as_of: datetime, counted: DataFrame | None = None
) -> DataFrame:
    """Run one hourly refresh of all three tables for the last six full hours before ``as_of``.

    Returns the events that were counted. To rerun with late-arriving data, pass that result as
    ``counted`` and only the new events as ``events``.
    """
    return write_stats(events, location, Windows.of_run(as_of), counted=counted)


def write_stats(
    events: DataFrame,
    location: str,
    windows: Windows,
    statistics: Sequence[Statistic] = STATISTICS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``statistics`` for the ``windows`` of one or more runs into their tables.

    ``events`` are topic records or typed events. Missing tables are created under ``location``.
    Each write is atomic and replaces rows by key, so a failed run can safely be retried.

    Returns the parsed events within the windows. Pass them as ``counted`` to a later call with
    the same windows and statistics to aggregate them together with its ``events``.
    """
    spark = events.sparkSession
    columns = dict.fromkeys(
        name for statistic in statistics for name in statistic.columns
    )
    if is_encoded(events):
        events = prefilter_by_time_range(events, *windows.span)
    window_events = windows.covered(flatten_events(events, *columns))
    if counted is not None:
        window_events = counted.unionByName(window_events)
    if len(statistics) > 1 or BUSIEST_USERS in statistics:
        # Materialize so the source is read and parsed once and every pass sees the same records.
        window_events = materialize(window_events)

    def upsert_statistic(statistic: Statistic) -> None:
        statistic.spec.create(spark, location).upsert(
            statistic.rows(window_events, windows)
        )

    run_concurrently(
        spark, *(partial(upsert_statistic, statistic) for statistic in statistics)
    )
    return window_events


def catch_up(
    events: DataFrame, location: str, first_run: datetime, last_run: datetime
) -> int:
    """Update the tables as if each hourly run from ``first_run`` through ``last_run`` had executed.

    Runs up to and including ``get_last_finished_run`` are skipped, so this can be scheduled hourly.
    Processes all pending runs in a single pass over the events and returns the number of runs.
    """
    spark = events.sparkSession
    last_finished = get_last_finished_run(spark, location)
    first_pending = (
        as_utc(first_run)
        if last_finished is None
        else max(as_utc(first_run), last_finished + HOUR)
    )
    if to_epoch_hour(first_pending) > to_epoch_hour(last_run):
        return 0
    windows = Windows.of_runs(first_pending, last_run)
    write_stats(events, location, windows)
    Folder(spark, f"{location}/{_FINISHED_RUNS}").write_text(
        as_utc(last_run).strftime(_RUN_NAME_FORMAT)
    )
    return len(windows.starts)


def get_last_finished_run(spark: SparkSession, location: str) -> datetime | None:
    """Return the scheduled time of the latest run completed by ``catch_up``, if any."""
    markers = Folder(spark, f"{location}/{_FINISHED_RUNS}").names()
    return as_utc(datetime.strptime(markers[-1], _RUN_NAME_FORMAT)) if markers else None
