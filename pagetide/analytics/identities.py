"""Identity resolution: user name history and account linking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import MINUTE, period_number
from pagetide.operators.components import connected_components
from pagetide.operators.joins import skew_aware_join
from pagetide.workspace import materialize

_ACCOUNT_KEY = ["domain", "user_id"]


def build_name_history(users: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Build an SCD Type 2 name history per id in ``users``, with versions and validity intervals.

    Consecutive runs of the same name are computed per time bucket of length ``period``. An id
    has one row per timestamp, so the bucket length bounds its row count. Only a bucket's first
    and last runs can cross its boundaries, so only those two enter the per-id window, regardless
    of how often the name changes.
    """
    runs = materialize(_name_runs_by_period(users, period))
    is_boundary_run = "run = 1 OR valid_to IS NULL"
    user_window = "PARTITION BY id ORDER BY valid_from"
    version_increment = (
        f"IF(run > 1, run - 1, int(NOT name <=> lag(name) OVER ({user_window})))"
    )
    boundary_runs = (
        runs.filter(is_boundary_run)
        .selectExpr(
            "* EXCEPT (valid_to)",
            f"coalesce(valid_to, lead(valid_from) OVER ({user_window})) AS valid_to",
            f"{version_increment} AS step",
        )
        .selectExpr("* EXCEPT (step)", f"sum(step) OVER ({user_window}) AS version")
    )
    version_offsets = boundary_runs.filter("run = 1").selectExpr(
        "id", "period", "version - 1 AS base"
    )
    interior_runs = (
        runs.filter(f"NOT ({is_boundary_run})")
        .join(version_offsets, ["id", "period"])
        .selectExpr(
            "id", "base + run AS version", "name", "valid_from", "valid_to", "pages"
        )
    )
    merged_runs = boundary_runs.groupBy("id", "version", "name").agg(
        *named_exprs(
            valid_from="min(valid_from)",
            valid_to="max_by(valid_to, valid_from)",
            pages="sum(pages)",
        )
    )
    return merged_runs.unionByName(interior_runs).selectExpr(
        "id",
        "int(version) AS version",
        "name",
        "valid_from",
        "valid_to",
        "pages AS number_of_pages",
    )


def link_accounts(archive: DataFrame) -> DataFrame:
    """Map each account to a person, with that person's account and page counts.

    Accounts that ever shared a name are linked transitively into one person. Only a renamed
    account can link two names, so connected components runs on that small subset of names.
    """
    required_cols = (*_ACCOUNT_KEY, "user_name")
    account_names = materialize(
        filter_not_null(
            flatten_events(archive, *required_cols, "record_id"), *required_cols
        )
        .groupBy(*required_cols)
        .agg(*named_exprs(pages="count(DISTINCT record_id)"))
    )
    accounts = account_names.groupBy(*_ACCOUNT_KEY).agg(
        *named_exprs(name="min(user_name)", names="count(*)", pages="sum(pages)")
    )
    renamed_accounts = accounts.filter("names > 1").select(*_ACCOUNT_KEY, "name")
    edges = skew_aware_join(
        account_names, renamed_accounts, _ACCOUNT_KEY, ["user_name"], "inner"
    )
    components = connected_components(edges.selectExpr("name AS a", "user_name AS b"))
    linked_accounts = materialize(
        skew_aware_join(
            accounts, components.toDF("name", "chain"), ["name"], _ACCOUNT_KEY
        ).selectExpr(*_ACCOUNT_KEY, "name", "pages", "coalesce(chain, name) AS person")
    )
    person_stats = linked_accounts.groupBy("person").agg(
        *named_exprs(
            person_name="min(name)", accounts="count(*)", person_pages="sum(pages)"
        )
    )
    return skew_aware_join(
        linked_accounts, person_stats, ["person"], _ACCOUNT_KEY, "inner"
    ).select(*_ACCOUNT_KEY, "person_name", "accounts", "person_pages")


def _name_runs_by_period(users: DataFrame, period: timedelta) -> DataFrame:
    """Group consecutive rows with the same name into runs per id and period (gaps and islands).

    Runs are numbered from 1. The last run in each period has a null ``valid_to``.
    """
    period_window = "PARTITION BY id, period ORDER BY ingest_ts"
    return (
        filter_not_null(users, "name")
        .withColumn("period", period_number("ingest_ts", period))
        .selectExpr("*", f"NOT name <=> lag(name) OVER ({period_window}) AS changes")
        .selectExpr("*", f"count_if(changes) OVER ({period_window}) AS run")
        .groupBy("id", "period", "run", "name")
        .agg(*named_exprs(valid_from="min(ingest_ts)", pages="count(*)"))
        .selectExpr(
            "*",
            "lead(valid_from) OVER (PARTITION BY id, period ORDER BY run) AS valid_to",
        )
    )
