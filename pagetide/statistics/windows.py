"""Sliding windows for the statistics, covering the last full hours before each hourly run.

Both bounds are exclusive, so an event exactly on the hour belongs to neither the window that
starts at that instant nor the one that ends there. In a DataFrame, a window is identified by
``start_hour``, the epoch hour at which it starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import (
    HOUR,
    to_epoch_hour,
    hour_start,
    to_micros,
    epoch_hour_to_datetime,
    period_number,
)

WINDOW_HOURS = 6
SLOT_COLUMNS = ("hour", "on_the_hour")


def window_bounds(
    as_of: datetime, hours: int = WINDOW_HOURS
) -> tuple[datetime, datetime]:
    """Return the UTC start and end of the last ``hours`` full hours before ``as_of``."""
    end_hour = to_epoch_hour(as_of)
    return epoch_hour_to_datetime(end_hour - hours), epoch_hour_to_datetime(end_hour)


def filter_window(
    events: DataFrame, as_of: datetime, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Filter to rows whose ``event_time`` is strictly between the ``window_bounds``."""
    return Windows.of_run(as_of, hours).covered(events)


def with_slot(events: DataFrame) -> DataFrame:
    """Add ``SLOT_COLUMNS`` from ``event_time``. All events in a slot belong to the same windows."""
    return events.select(
        "*",
        period_number("event_time", HOUR).alias("hour"),
        *named_exprs(on_the_hour=f"unix_micros(event_time) % {to_micros(HOUR)} = 0"),
    )


@dataclass(frozen=True)
class Windows:
    """Windows of length ``hours`` starting at each epoch hour in ``starts`` (every hour if None)."""

    starts: range | None = None
    hours: int = WINDOW_HOURS

    def __post_init__(self) -> None:
        if self.hours < 1:
            raise ValueError(f"A window lasts at least one hour, not {self.hours}.")
        if self.starts is not None and not self.starts:
            raise ValueError("The last run lies before the first.")

    @classmethod
    def of_run(cls, as_of: datetime, hours: int = WINDOW_HOURS) -> Windows:
        """Return the single window for a run at ``as_of``."""
        return cls.of_runs(as_of, as_of, hours)

    @classmethod
    def of_runs(
        cls, first_run: datetime, last_run: datetime, hours: int = WINDOW_HOURS
    ) -> Windows:
        """Return the windows for the hourly runs from ``first_run`` through ``last_run``."""
        return cls(
            range(
                to_epoch_hour(first_run) - hours, to_epoch_hour(last_run) - hours + 1
            ),
            hours,
        )

    @property
    def is_single(self) -> bool:
        """Whether there is exactly one window."""
        return self.starts is not None and len(self.starts) == 1

    @property
    def span(self) -> tuple[datetime, datetime]:
        """The start of the first window and the end of the last."""
        return epoch_hour_to_datetime(self.starts[0]), epoch_hour_to_datetime(
            self.starts[-1] + self.hours
        )

    def last(self, count: int) -> Windows:
        """Return the last ``count`` windows."""
        return replace(self, starts=self.starts[-count:])

    def covered(self, events: DataFrame) -> DataFrame:
        """Filter to rows whose ``event_time`` falls within the windows."""
        if self.starts is None:
            return events.filter("event_time IS NOT NULL")
        start, end = (f"TIMESTAMP '{bound.isoformat()}'" for bound in self.span)
        return events.filter(f"event_time > {start} AND event_time < {end}")

    def spread(self, slotted_df: DataFrame) -> DataFrame:
        """Explode each row into one row per window containing its slot, adding ``start_hour``."""
        condition = "NOT (on_the_hour AND start_hour = hour)"
        if self.starts is not None:
            condition += (
                f" AND start_hour BETWEEN {self.starts[0]} AND {self.starts[-1]}"
            )
        explode_expr = f"explode(sequence(hour - {self.hours - 1}, hour)) AS start_hour"
        return slotted_df.selectExpr("*", explode_expr).filter(condition)

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Replace ``start_hour`` with the ``window_start`` and ``window_end`` timestamps."""
        return df.select(
            hour_start("start_hour").alias("window_start"),
            hour_start(f"start_hour + {self.hours}").alias("window_end"),
            "*",
        ).drop("start_hour")

    def totals(
        self, events: DataFrame, group_cols: Sequence[str], **metrics: str
    ) -> DataFrame:
        """Sum the SQL expressions in ``metrics``, grouped by ``start_hour`` and ``group_cols``.

        To share work across overlapping windows, events are pre-aggregated per slot and only
        the partial sums are exploded into windows.
        """
        window_events = self.covered(events)
        sums = named_exprs(**{name: f"sum({expr})" for name, expr in metrics.items()})
        if self.is_single:
            start_expr = f"bigint({self.starts[0]}) AS start_hour"
            return (
                window_events.groupBy(*group_cols)
                .agg(*sums)
                .selectExpr(start_expr, "*")
            )
        partial_sums = (
            with_slot(window_events).groupBy(*SLOT_COLUMNS, *group_cols).agg(*sums)
        )
        totals = (F.sum(name).alias(name) for name in metrics)
        return self.spread(partial_sums).groupBy("start_hour", *group_cols).agg(*totals)
