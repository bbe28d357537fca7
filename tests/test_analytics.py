"""Tests for analytics that traverse long chains or combine results across partitions."""

from __future__ import annotations

from datetime import timedelta

import pytest

from pagetide.analytics.creators import sessionize_page_creations
from pagetide.analytics.identities import link_accounts, build_name_history
from pagetide.analytics.titles import recreated_titles, resolve_redirects
from pagetide.functions.clock import DAY, MINUTE
from pagetide.plans.definitions import load_sql_definition
from pagetide.sources.inputs import read_input
from tests.building import archive, utc_time, make_event
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples
from tests.watching import watched


def make_redirect_event(title: str, target: str, **fields) -> dict:
    return make_event(
        title=title, page_is_redirect=True, comment=f"→ [[{target}]]", **fields
    )


def test_session_ends_only_when_gap_exceeds_thirty_minutes(spark):
    session_times = [utc_time("30 23:10") + i * 30 * MINUTE for i in range(100)]
    next_session_start = session_times[-1] + 30 * MINUTE + timedelta(microseconds=1)
    events = [
        make_event(time, domain=["a", "b", None][i % 3])
        for i, time in enumerate(session_times)
    ]
    assert collect_tuples(
        sessionize_page_creations(
            archive(spark, *events, make_event(next_session_start, bot=True))
        )
    ) == [
        (1, session_times[0], session_times[-1], 100, 2, False),
        (1, next_session_start, next_session_start, 1, 1, True),
    ]


@pytest.mark.parametrize("period", [MINUTE, DAY, 1000 * DAY])
def test_name_history_is_independent_of_period_length(spark, odd_dir, period):
    history_df = build_name_history(read_input(spark, odd_dir, "stored_users"), period)
    assert_same_rows(
        collect_dicts(history_df),
        run_sql(load_sql_definition("user_name_history"), odd_dir),
    )


def test_links_accounts_across_long_rename_chain(spark):
    rename_chain = [
        make_event(user=i, name=f"Name {i + step:02}")
        for i in range(30)
        for step in (0, 1)
    ]
    same_id_other_domain = make_event(domain="b.example", user=3, name="Someone else")
    assert collect_tuples(
        link_accounts(archive(spark, *rename_chain, same_id_other_domain))
    ) == [
        *(("a.example", user_id, "Name 00", 30, 60) for user_id in range(30)),
        ("b.example", 3, "Someone else", 1, 1),
    ]


def make_synthetic_pages(
    spark, num_rows: int, title_expr: str, page_id_expr: str = "id"
):
    """Build events in eight partitions, with title and page ID as SQL expressions over ``id``."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "struct('a.example' AS domain, timestamp(NULL) AS dt) AS meta",
        "struct('Ada' AS user_text) AS performer",
        f"string({title_expr}) AS page_title",
        f"string({page_id_expr}) AS page_id",
    )


def test_titles_with_one_page_id_are_shuffled_once(spark):
    num_rows = 100_000
    with watched(spark) as metrics:
        rows = collect_tuples(
            recreated_titles(
                make_synthetic_pages(spark, num_rows, f"id % {num_rows - 1}")
            )
        )
    assert rows == [("a.example", "0", 2, 1, None, None)]
    assert metrics.shuffled_rows < 1.5 * num_rows


@pytest.mark.parametrize(
    ("page_id", "creations"), [("id", 10_000), ("least(id, 1)", 2)]
)
def test_skewed_title_is_distributed_across_tasks(
    spark, many_tasks, page_id, creations
):
    events_df = make_synthetic_pages(spark, 30_000, "IF(id % 3 = 0, 0, id)", page_id)
    with watched(spark) as metrics:
        assert collect_tuples(recreated_titles(events_df)) == [
            ("a.example", "0", creations, 1, None, None)
        ]
    assert metrics.most_rows_fetched < 10_000


def test_recreation_counts_are_exact_among_more_frequent_titles(spark):
    frequent_events = [make_event(title=f"Sent often {i}") for i in range(40)] * 10
    first_ts = utc_time("10 01:00")
    last_ts = utc_time("12 01:00")
    events = [
        *[make_event(title="Copied", record_id=1)] * 2,
        *(make_event(title="Sent again", name=name) for name in ("Ada", "Bo")),
        *(make_event(title="No second id", page_id=page_id) for page_id in ("1", None)),
        *(make_event(title=None, page_id=page_id) for page_id in "12"),
        *(make_event(domain=None, page_id=page_id) for page_id in "12"),
        *(
            make_event(title=title, page_id=title)
            for title in ("é", "e\u0301", "É", "é ")
        ),
        *(
            make_event(None, "", name=None, title="", page_id=page_id)
            for page_id in ("", " ")
        ),
        make_event(first_ts, page_id="7"),
        make_event(last_ts, page_id="7", name=""),
        make_event(None, page_id="07", name=None),
        make_event(utc_time("20 01:00"), page_id=None, name="Cy"),
        make_event(domain="b.example", page_id="8"),
    ]
    assert collect_tuples(
        recreated_titles(archive(spark, *frequent_events, *events))
    ) == [
        ("", "", 2, 0, None, None),
        ("a.example", "Title", 2, 2, first_ts, last_ts),
    ]


def test_resolves_redirect_chains_of_any_length(spark):
    events = [
        make_event(title="Step 0"),
        *(make_redirect_event(f"Step {i}", f"Step {i - 1}") for i in range(1, 71)),
        *(make_redirect_event(f"Ring {i}", f"Ring {(i + 1) % 7}") for i in range(7)),
        make_redirect_event("Into the ring", "Ring 3"),
        make_redirect_event("Itself", "Itself"),
        make_redirect_event("Abroad", "Step 0", domain="b.example"),
        make_redirect_event("To a mute one", "Mute"),
        make_event(title="Mute", page_is_redirect=True, comment="]] no target [["),
        make_redirect_event("No longer one", "Step 0"),
        make_event(title="No longer one"),
    ]
    rows = collect_tuples(resolve_redirects(archive(spark, *events)))
    loop_titles = [*(f"Ring {i}" for i in range(7)), "Into the ring", "Itself"]
    assert len(rows) == 82
    assert {row[1]: row[2:] for row in rows} == {
        **{f"Step {i}": ("resolved", "Step 0", i) for i in range(1, 71)},
        **dict.fromkeys(loop_titles, ("loop", None, None)),
        **dict.fromkeys(["Abroad", "To a mute one", "Mute"], ("unknown", None, None)),
    }
