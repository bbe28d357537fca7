"""Analytics queries, approximate aggregations and models over the event archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import creators, domains, estimates, identities, titles
from pagetide.models import bots, forecast, kinds
from pagetide.sources.inputs import read_input
from pagetide.workspace import create_scratch_folder

# Default day to forecast.
FORECAST_DAY = date(2024, 1, 19)


def top_users_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each domain's 20 most active accounts per day."""
    return domains.top_users_per_domain(_read_archive(spark, data_dir))


def creator_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page counts for bot, registered and anonymous users by domain and namespace."""
    return domains.count_pages_by_user_type(_read_archive(spark, data_dir))


def user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages created per user group and domain."""
    return domains.user_group_activity(_read_archive(spark, data_dir))


def domain_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly page creation spikes per domain and identify the top creator in each."""
    return domains.detect_hourly_spikes(_read_archive(spark, data_dir))


def domain_creator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in human creators between domains."""
    return domains.compute_creator_overlap(_read_archive(spark, data_dir))


def creation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page creations with a 30-minute inactivity timeout."""
    return creators.sessionize_page_creations(_read_archive(spark, data_dir))


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention of human creators after their first active day."""
    return creators.creator_retention(_read_archive(spark, data_dir))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name history of each id in the users table, with validity periods."""
    return identities.build_name_history(read_input(spark, data_dir, "stored_users"))


def link_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that belong to the same person across domains by shared names and renames."""
    return identities.link_accounts(_read_archive(spark, data_dir))


def recreated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that were created more than once on a domain."""
    return titles.recreated_titles(_read_archive(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, detecting cycles and broken redirects."""
    return titles.resolve_redirects(_read_archive(spark, data_dir))


def approx_creators_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write creator sketches per domain and day, then estimate distinct counts from them."""
    sketches = estimates.update_creator_sketches(
        _read_archive(spark, data_dir), create_scratch_folder(spark)
    )
    return estimates.estimate_distinct_creators(sketches.read())


def approx_window_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users and bots created pages in each sliding six-hour window."""
    return estimates.estimate_creators_per_window(_read_archive(spark, data_dir))


def approx_heavy_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate all-time top 20 users (heavy hitters) without counting every user."""
    return estimates.find_heavy_hitters(_read_archive(spark, data_dir))


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size quantiles of new pages per domain, for bots and non-bots."""
    return estimates.estimate_page_size_quantiles(_read_archive(spark, data_dir))


def train_and_score_bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the bot flag and score every user to detect unflagged bots."""
    return bots.score_accounts(_read_archive(spark, data_dir))


def cluster_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creators into five clusters by the volume and type of pages they create."""
    return kinds.cluster_creators(_read_archive(spark, data_dir))


def forecast_hourly_pages_by_domain(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each domain's hourly page counts for a day from its daily seasonality."""
    return forecast.forecast_day(_read_archive(spark, data_dir), day)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "page_events")
