"""Per-domain creator breakdowns and activity spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import latest_non_null, named_exprs
from pagetide.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    hour_start,
    period_number,
    utc_date,
)
from pagetide.operators.ranking import top_k_per_group
from pagetide.statistics.creators import TOP_USERS, top_users_order


def top_users_per_domain(events: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` accounts by page count per domain and UTC day, with their page share.

    User ids are scoped to a domain, so the same id on two domains counts as two accounts.
    """
    required_cols = ("event_time", "domain", "user_id")
    pages = filter_not_null(
        flatten_events(events, *required_cols, "user_name"), *required_cols
    ).withColumn("event_date", utc_date("event_time"))
    group_cols = ["event_date", "domain"]
    accounts = pages.groupBy(*group_cols, "user_id").agg(
        latest_non_null("user_name", ["event_time"]).alias("user_name"),
        *named_exprs(number_of_pages="count(*)"),
    )
    totals = pages.groupBy(*group_cols).agg(*named_exprs(all_pages="count(*)"))
    return (
        top_k_per_group(accounts, group_cols, top_users_order(), k)
        .join(totals, group_cols)
        .selectExpr(
            *group_cols,
            "list_position",
            "user_id",
            "user_name",
            "number_of_pages",
            "number_of_pages / all_pages AS page_share",
        )
    )


def count_pages_by_user_type(events: DataFrame) -> DataFrame:
    """Count pages by bot, registered and anonymous users per namespace, per domain and overall."""
    count_exprs = {
        "created_pages": "count(*)",
        "by_bots": "count_if(is_bot)",
        "by_registered": "count_if(is_bot IS NOT true AND user_id IS NOT NULL)",
        "by_anonymous": "count_if(is_bot IS NOT true AND user_id IS NULL)",
        "redirects": "count_if(page_is_redirect)",
    }
    # Pre-aggregate so the rollup expands per-user rows rather than individual events.
    user_counts = (
        flatten_events(
            events, "domain", "page_namespace", "user_id", "is_bot", "page_is_redirect"
        )
        .groupBy("domain", col("page_namespace").alias("namespace"), "user_id")
        .agg(*named_exprs(**count_exprs))
    )
    return (
        user_counts.rollup("domain", "namespace")
        .agg(
            *named_exprs(
                grain="array('namespace', 'domain', 'all')[bit_count(grouping_id())]",
                **{name: f"sum({name})" for name in count_exprs},
                creators="count(DISTINCT user_id)",
            )
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def user_group_activity(events: DataFrame) -> DataFrame:
    """Count pages per domain and user group, with each group's share of the domain total."""
    pages = filter_not_null(
        flatten_events(events, "domain", "user_id", "user_groups", "is_bot"), "domain"
    )
    group_counts = (
        pages.selectExpr("*", "explode(array_distinct(user_groups)) AS user_group")
        .filter("user_group IS NOT NULL")
        .groupBy("domain", "user_group")
        .agg(
            *named_exprs(
                created_pages="count(*)",
                created_by_bots="count_if(is_bot)",
                creators="count(DISTINCT user_id)",
            )
        )
    )
    totals = pages.groupBy("domain").agg(*named_exprs(all_pages="count(*)"))
    return group_counts.join(totals, "domain").selectExpr(
        *group_counts.columns, "created_pages / all_pages AS page_share"
    )


def detect_hourly_spikes(
    events: DataFrame, min_pages: int = 5, factor: int = 4
) -> DataFrame:
    """Find hours when a domain's page count is at least ``factor`` times its prior 24-hour mean.

    ``top_user_id`` is the registered user who created the most pages in that hour. The archive's
    first 24 hours have no baseline and are never flagged.
    """
    hourly_counts = (
        filter_not_null(
            flatten_events(events, "domain", "event_time", "user_id"),
            "domain",
            "event_time",
        )
        .groupBy("domain", period_number("event_time", HOUR).alias("hour"), "user_id")
        .agg(*named_exprs(pages="count(*)"))
        .groupBy("domain", "hour")
        .agg(
            *named_exprs(
                created_pages="sum(pages)",
                top_user_id="min(IF(user_id IS NULL, NULL, struct(-pages, user_id))).user_id",
            )
        )
    )
    trailing_frame = (
        f"ORDER BY hour RANGE BETWEEN {HOURS_PER_DAY} PRECEDING AND 1 PRECEDING"
    )
    trailing_sum = (
        f"coalesce(sum(created_pages) OVER (PARTITION BY domain {trailing_frame}), 0)"
    )
    first_hour = hourly_counts.selectExpr("min(hour)").scalar()
    return (
        hourly_counts.selectExpr("*", f"{trailing_sum} AS previous_pages")
        .filter(f"created_pages >= {min_pages}")
        .filter(f"created_pages * {HOURS_PER_DAY} >= previous_pages * {factor}")
        .filter(col("hour") >= first_hour + HOURS_PER_DAY)
        .withColumn("window_start", hour_start("hour"))
        .select(
            "domain", "window_start", "created_pages", "previous_pages", "top_user_id"
        )
    )


def compute_creator_overlap(events: DataFrame) -> DataFrame:
    """Return domain pairs that share non-bot creators, with their Jaccard ``similarity``.

    Creators are matched by name because ids differ between domains. To avoid a self-join on
    events or creators, each creator is reduced to a set of domains and identical sets are
    aggregated. Each set is then exploded only into pairs that appear in the result.
    """
    required_cols = ("domain", "user_id", "user_name")
    domain_sets = (
        filter_not_null(
            flatten_events(events, *required_cols, "is_bot"), *required_cols
        )
        .filter("is_bot IS NOT true")
        .select("user_name", "domain")
        .distinct()
        .groupBy("user_name")
        .agg(*named_exprs(domains="sort_array(collect_list(domain))"))
        .groupBy("domains")
        .agg(*named_exprs(creators="count(*)"))
    )
    exploded = domain_sets.selectExpr("*", "posexplode(domains) AS (place, domain_a)")
    creator_counts = exploded.groupBy("domain_a").agg(
        *named_exprs(creators_a="sum(creators)")
    )
    pair_counts = (
        exploded.selectExpr(
            "*", "explode(slice(domains, place + 2, size(domains))) AS domain_b"
        )
        .groupBy("domain_a", "domain_b")
        .agg(*named_exprs(shared_creators="sum(creators)"))
    )
    return (
        pair_counts.join(creator_counts, "domain_a")
        .join(creator_counts.toDF("domain_b", "creators_b"), "domain_b")
        .selectExpr(
            "domain_a",
            "domain_b",
            "creators_a",
            "creators_b",
            "shared_creators",
            "shared_creators / (creators_a + creators_b - shared_creators) AS similarity",
        )
    )
