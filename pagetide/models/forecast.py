"""Forecast each domain's hourly page counts from its daily seasonality.

Seasonality is the mean daily profile, decomposed into a level and twelve Fourier harmonics.
Counts are bursty, so the model limits overfitting in two ways: one-off bursts are capped before
averaging, and each harmonic is shrunk according to its strength relative to day-to-day variance.
Bursts that recur at no fixed hour raise the level of the whole day.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    to_epoch_hour,
    hour_of_day,
    hour_start,
    epoch_hour_to_datetime,
    period_number,
)
from pagetide.workspace import materialize

# Counts for each hour of day are capped at this factor * (second-highest count + 1).
_BURST_FACTOR = 2
_MIN_DAYS_FOR_BURST_DETECTION = 3
# The 24-hour harmonic only has to exceed the noise; higher ones must exceed it by this factor.
_NOISE_FACTOR = 4
# Precise enough for practical use while masking rounding differences from summation order.
_DECIMALS = 6

_ANGLE_SQL = f"2 * pi() * wave * hour_of_day / {HOURS_PER_DAY}"
_MAX_HARMONIC = HOURS_PER_DAY // 2


def forecast_day(events: DataFrame, day: date) -> DataFrame:
    """Return a ``forecast`` for each hour of the UTC ``day`` and each domain with earlier events.

    The model is fitted only on data before that day. For evaluation, each row also includes the
    actual ``created_pages``, as far as ``events`` covers the hour, and the previous day's count.
    """
    cutoff_hour = to_epoch_hour(datetime.combine(day, time.min))
    hourly_counts = materialize(
        filter_not_null(flatten_events(events, "domain", "event_time"), "domain")
        .filter(col("event_time") < epoch_hour_to_datetime(cutoff_hour + HOURS_PER_DAY))
        .groupBy("domain", period_number("event_time", HOUR).alias("hour"))
        .agg(*named_exprs(pages="count(*)"))
        .withColumn("hour_of_day", hour_of_day("hour"))
    )
    actuals = (
        hourly_counts.filter(f"hour >= {cutoff_hour - HOURS_PER_DAY}")
        .groupBy("domain", "hour_of_day")
        .agg(
            *named_exprs(
                that_day=f"sum(pages) FILTER (WHERE hour >= {cutoff_hour})",
                day_before=f"sum(pages) FILTER (WHERE hour < {cutoff_hour})",
            )
        )
    )
    return (
        _predict(
            _compute_fourier_terms(
                _compute_daily_profile(
                    hourly_counts.filter(f"hour < {cutoff_hour}"), cutoff_hour
                )
            )
        )
        .join(actuals, ["domain", "hour_of_day"], "left")
        .select(
            "domain",
            hour_start(f"{cutoff_hour} + hour_of_day").alias("window_start"),
            *named_exprs(created_pages="coalesce(that_day, 0)"),
            *named_exprs(previous_day_pages="coalesce(day_before, 0)"),
            "forecast",
        )
    )


def _compute_daily_profile(hourly_counts: DataFrame, cutoff_hour: int) -> DataFrame:
    """Compute the capped ``mean``, its ``noise`` and the ``burst`` excess per domain and hour of day."""
    cap = f"IF(days < {_MIN_DAYS_FOR_BURST_DETECTION}, NULL, {_BURST_FACTOR} * (nvl(get(seen, 1), 0) + 1))"

    def daily_mean_sql(array_col: str, term: str = "pages") -> str:
        return f"aggregate({array_col}, 0D, (total, pages) -> total + {term}) / days"

    return (
        # Each domain has only one row per hour, and all later steps reuse this partitioning.
        hourly_counts.repartition("domain")
        .groupBy("domain", "hour_of_day")
        .agg(*named_exprs(seen="sort_array(collect_list(double(pages)), false)"))
        .withColumn("first_hour", hourly_counts.selectExpr("min(hour)").scalar())
        .selectExpr(
            "*",
            f"({cutoff_hour} + hour_of_day - first_hour) div {HOURS_PER_DAY} AS days",
        )
        .selectExpr("*", f"transform(seen, pages -> least(pages, {cap})) AS capped")
        .withColumn("mean", expr(daily_mean_sql("capped")))
        .withColumn("square", expr(daily_mean_sql("capped", "pages * pages")))
        .selectExpr(
            "domain",
            "hour_of_day",
            "mean",
            "IF(days > 1, greatest(square - mean * mean, 0) / (days - 1), square) AS noise",
            f"{daily_mean_sql('seen')} - mean AS burst",
        )
    )


def _compute_fourier_terms(daily_profile: DataFrame) -> DataFrame:
    """Compute the daily profile's Fourier coefficients and their shrinkage factors (``trust``).

    Harmonic 0 is the level. All bursts are added back to it except the largest, which may be a
    one-off.
    """
    noise_threshold = f"IF(wave = 1, 1, {_NOISE_FACTOR}) * noise"
    noise_ratio = f"try_divide({noise_threshold}, cosine * cosine + sine * sine)"
    return (
        daily_profile.selectExpr("*", f"explode(sequence(0, {_MAX_HARMONIC})) AS wave")
        .groupBy("domain", "wave")
        .agg(
            *named_exprs(
                cosine=f"sum(mean * cos({_ANGLE_SQL})) + IF(wave = 0, sum(burst) - max(burst), 0)",
                sine=f"sum(mean * sin({_ANGLE_SQL}))",
                noise="sum(noise)",
            )
        )
        .selectExpr("*", f"IF(wave = 0, 1, greatest(0, 1 - {noise_ratio})) AS trust")
    )


def _predict(fourier_terms: DataFrame) -> DataFrame:
    # Double every harmonic except DC and Nyquist to account for its negative frequency.
    weight = f"trust * IF(wave IN (0, {_MAX_HARMONIC}), 1, 2) / {HOURS_PER_DAY}"
    contribution = f"{weight} * (cosine * cos({_ANGLE_SQL}) + sine * sin({_ANGLE_SQL}))"
    return (
        fourier_terms.selectExpr(
            "*", f"explode(sequence(0L, {HOURS_PER_DAY - 1})) AS hour_of_day"
        )
        .groupBy("domain", "hour_of_day")
        .agg(
            *named_exprs(
                forecast=f"bround(greatest(0D, sum({contribution})), {_DECIMALS})"
            )
        )
    )
