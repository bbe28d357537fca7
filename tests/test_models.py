"""Tests for the ML models, including evaluation on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit

from pagetide.functions.clock import DAY, HOUR
from pagetide.models.bots import score_accounts
from pagetide.models.forecast import forecast_day
from pagetide.models.kinds import CREATOR_FEATURES, cluster_creators
from pagetide.plans import analytics
from pagetide.plans.definitions import load_sql_definition
from pagetide.sources.inputs import read_input
from tests.building import archive, utc_time, make_event
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples


def test_held_out_bots_score_higher_than_held_out_humans(spark, large_sample_dir):
    users = collect_dicts(
        analytics.train_and_score_bot_classifier(spark, large_sample_dir)
    )
    bot_scores, human_scores = (
        np.array(
            [
                user["score"]
                for user in users
                if user["held_out"] and user["is_bot"] is label
            ]
        )
        for label in (True, False)
    )
    assert len(bot_scores) >= 30 and len(human_scores) >= 30
    roc_auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert roc_auc >= 0.95


def test_scores_ignore_names_groups_and_held_out_labels(spark, sample_dir, many_tasks):
    events = read_input(spark, sample_dir, "page_events")
    flipped_label = "IF(performer.user_id % 5 = 0, NOT performer.user_is_bot, performer.user_is_bot)"
    masked_performer = (
        col("performer")
        .withField("user_is_bot", expr(flipped_label))
        .withField("user_text", lit("Someone"))
        .withField("user_groups", array(lit("user")))
    )
    original_scores, masked_scores = (
        dict(collect_tuples(score_accounts(df), "user_id", "score"))
        for df in (
            events,
            events.withColumn("performer", masked_performer).repartition(5),
        )
    )
    assert masked_scores == original_scores


def test_all_edge_case_users_are_labelled_and_scored(spark, odd_dir):
    users = collect_dicts(analytics.train_and_score_bot_classifier(spark, odd_dir))
    assert all(0 <= user.pop("score") <= 1 for user in users)
    assert_same_rows(
        users, run_sql(load_sql_definition("ground_truth/bot_labels"), odd_dir)
    )


def test_scores_are_constant_with_single_class_training_data(spark):
    events = archive(
        spark,
        make_event(user=1),
        make_event(user=2, bot=None),
        make_event(user=5, bot=True),
    )
    assert collect_tuples(score_accounts(events)) == [
        (1, False, False, 0.5),
        (2, None, False, 0.5),
        (5, True, True, 0.5),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_creators_form_five_compact_clusters(spark, request, tables):
    users = collect_dicts(
        analytics.cluster_creators(spark, request.getfixturevalue(tables))
    )
    points = np.array(
        [[user[feature] for feature in CREATOR_FEATURES] for user in users]
    )
    labels = np.array([user["cluster_id"] for user in users])
    assert set(labels) == set(range(5))
    assert len(np.unique(points, axis=0)) == len(
        np.unique(np.c_[points, labels], axis=0)
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_features_count_each_record_once_and_treat_nulls_as_false(spark, odd_dir):
    users = analytics.cluster_creators(spark, odd_dir).drop("cluster_id")
    assert_same_rows(
        collect_dicts(users),
        run_sql(load_sql_definition("ground_truth/creator_traits"), odd_dir),
    )


@pytest.mark.parametrize("points", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, points):
    events = [
        make_event(user=user)
        for user in range(40)
        for _ in range(1 + user * (user < points))
    ]
    labels = collect_tuples(cluster_creators(archive(spark, *events)), "cluster_id")
    assert set(labels) == {(label,) for label in range(min(points, 5))}


@pytest.mark.parametrize("day", [17, 19])
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(
    spark, large_sample_dir, day
):
    hourly_rows = run_sql(
        load_sql_definition("ground_truth/pages_per_hour"), large_sample_dir
    )
    page_counts = {(row["domain"], row["hour"]): row["pages"] for row in hourly_rows}
    forecast_start = utc_time(f"{day} 00:00")
    training_hours = (forecast_start - min(hour for _, hour in page_counts)) / HOUR
    mean_by_domain: dict[str, float] = {}
    for (domain, hour), pages in page_counts.items():
        if hour < forecast_start:
            mean_by_domain[domain] = (
                mean_by_domain.get(domain, 0) + pages / training_hours
            )

    rows = collect_tuples(
        analytics.forecast_hourly_pages_by_domain(
            spark, large_sample_dir, forecast_start.date()
        )
    )
    assert [row[:4] for row in rows] == [
        (
            domain,
            hour,
            page_counts.get((domain, hour), 0),
            page_counts.get((domain, hour - DAY), 0),
        )
        for domain in sorted(mean_by_domain)
        for hour in (forecast_start + i * HOUR for i in range(24))
    ]
    actual, previous_day, forecast = np.array([row[2:] for row in rows]).T
    squared_error = ((forecast - actual) ** 2).sum()
    assert forecast.min() >= 0
    assert squared_error < ((previous_day - actual) ** 2).sum()
    assert (
        squared_error
        < ((np.array([mean_by_domain[row[0]] for row in rows]) - actual) ** 2).sum()
    )


def test_forecast_outperforms_seasonal_naive_baseline_on_sparse_counts(
    spark, sample_dir
):
    rows = collect_tuples(analytics.forecast_hourly_pages_by_domain(spark, sample_dir))
    actual, previous_day, forecast = np.array([row[2:] for row in rows]).T
    assert ((forecast - actual) ** 2).sum() < ((previous_day - actual) ** 2).sum()


def test_forecast_learns_daily_seasonality_and_ignores_outliers_and_future_data(spark):
    nightly = [
        make_event(utc_time(f"{day} 03:10")) for day in range(10, 19) for _ in range(12)
    ]
    burst = [make_event(utc_time("14 15:30"))] * 500
    future = [make_event(utc_time("19 09:00"))] * 300 + [
        make_event(utc_time("19 09:00"), domain="new.example")
    ]
    forecast_df = forecast_day(
        archive(spark, *nightly, *burst, *future), date(2024, 1, 19)
    )
    forecast = [
        row[1] for row in collect_tuples(forecast_df, "window_start", "forecast")
    ]
    assert forecast == pytest.approx([12 * (hour == 3) for hour in range(24)], abs=0.3)


def test_recurring_bursts_at_varying_hours_raise_forecast_for_all_hours(spark):
    bursts = [
        make_event(utc_time(f"{10 + day} {2 * day:02}:30"))
        for day in range(9)
        for _ in range(240)
    ]
    forecast_df = forecast_day(archive(spark, *bursts), date(2024, 1, 19))
    assert [row[0] for row in collect_tuples(forecast_df, "forecast")] == pytest.approx(
        [10] * 24, rel=0.15
    )


def test_forecast_is_finite_with_less_than_one_day_of_history(spark):
    forecast_df = forecast_day(
        archive(spark, make_event(utc_time("18 23:30"))), date(2024, 1, 19)
    )
    forecast = np.array(collect_tuples(forecast_df, "forecast"))
    assert (
        forecast.shape == (24, 1)
        and np.isfinite(forecast).all()
        and forecast.min() >= 0
    )
