"""Tests for recovery from dropped messages. All events and invalid records are synthetic."""

from __future__ import annotations

import pytest

from pagetide.end_to_end import recover
from pagetide.quality.gaps import count_offset_anomalies
from pagetide.schemas import FEED_LINES, TOPIC_RECORDS
from pagetide.sources.topic import FolderTopic, KafkaTopic
from pagetide.statistics.refresh import run_statistics
from pagetide.statistics.tables import STATISTICS
from tests.building import (
    utc_time,
    append_parquet_file,
    make_event,
    make_df,
    encode_payload,
    make_record,
    records,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.watching import watched

AS_OF = utc_time("31 02:30")
KAFKA_POSITION_COLUMNS = ("record_partition", "record_offset")


def feed(spark, *events):
    texts = (f"data: {encode_payload(event).decode()}" for event in events)
    return make_df(
        spark,
        FEED_LINES,
        ((i, 1, utc_time("30 22:00"), text) for i, text in enumerate(texts)),
    )


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_existing_records_are_not_rescanned_after_repair(
    spark, tmp_path, topic, location, runner
):
    num_records = 4000
    old_event = make_event(
        utc_time("10 01:00"), event_id="old", user=None, page_id=None
    )
    for offsets in (range(num_records - 10), range(num_records - 10, num_records)):
        append_parquet_file(
            tmp_path / "topic",
            TOPIC_RECORDS,
            (make_record(old_event, i) for i in offsets),
        )
    with watched(spark) as metrics:
        report = recover(
            feed(spark, make_event(event_id="lost")), topic, location, runner, AS_OF
        )
        assert collect_tuples(report) == [("a.example", 1, 0, 1, 0, 1, 0, 0)]
    # Allow one scan each for ingestion, statistics, delivered IDs and the next available offset.
    assert metrics.rows_read < 4.5 * num_records
    assert metrics.shuffled_rows < num_records / 10


def test_statistics_match_full_recompute_of_repaired_topic(
    spark, tmp_path, topic, location, runner
):
    delivered_event = make_event(event_id="sent", title="Second")
    event_with_nulls = make_event(
        domain=None, user=None, name=None, bot=None, title=None
    )
    topic.publish(
        records(
            spark, delivered_event, delivered_event, event_with_nulls, None, '{"cut": '
        )
    )
    dropped_events = [
        make_event(
            utc_time("30 20:30"),
            event_id="earlier",
            title="First",
            name="Old name",
            page_id=2,
        ),
        make_event(
            utc_time("31 01:00"), "b.example", user=2, bot=True, event_id="elsewhere"
        ),
        make_event(domain=None, user=None, event_id="nowhere"),
        make_event(None, event_id="timeless"),
    ]
    lines = feed(
        spark,
        delivered_event,
        event_with_nulls,
        *dropped_events,
        *dropped_events,
        "not JSON",
    )
    expected_first_run = [
        ("a.example", 2, 1, 2, 2, 3, 0, 0),
        ("b.example", 1, 0, 1, 0, 1, 0, 1),
    ]
    expected_rerun = [
        ("a.example", 0, 2, 2, 3, 3, 0, 0),
        ("b.example", 0, 1, 1, 1, 1, 1, 1),
    ]
    assert (
        collect_tuples(recover(lines, topic, location, runner, AS_OF))
        == expected_first_run
    )
    replay_location = str(tmp_path / "replayed")
    run_statistics(topic.read(), replay_location, AS_OF)
    for table in STATISTICS:
        assert_same_rows(
            collect_dicts(table.read(spark, location)),
            collect_dicts(table.read(spark, replay_location)),
        )
    assert (
        collect_tuples(recover(lines, topic, location, runner, AS_OF)) == expected_rerun
    )


def test_repair_raises_on_offset_conflict_with_another_writer(
    spark, tmp_path, topic, location, runner
):
    topic.publish(records(spark, make_event(event_id="sent")))
    append_parquet_file(
        tmp_path / "topic",
        TOPIC_RECORDS,
        [make_record(make_event(), 1), make_record(make_event(), 2)],
    )
    with pytest.raises(RuntimeError, match="skipped or repeated offsets"):
        recover(
            feed(spark, make_event(event_id="lost")), topic, location, runner, AS_OF
        )


@pytest.mark.parametrize(
    ("appended", "faults"),
    [
        ([], (0, 0)),
        ([(0, 10), (0, 11), (1, 501)], (0, 0)),
        ([(2, 7), (3, 40)], (0, 0)),
        ([(0, 12)], (2, 0)),
        ([(0, 10), (1, 504)], (3, 0)),
        ([(0, 10), (0, 12), (0, 12)], (1, 1)),
        ([(0, 9), (0, 10)], (0, 1)),
        ([(0, 8)], (0, 2)),
        ([(0, None)], (0, 1)),
    ],
)
def test_appended_offsets_must_be_contiguous_per_partition(spark, appended, faults):
    schema = "record_partition bigint, record_offset bigint"
    existing_with_anomalies = [
        (0, 3),
        (0, 3),
        (0, 8),
        (0, 9),
        (1, 500),
        (2, None),
        (None, 700),
    ]
    assert (
        count_offset_anomalies(
            make_df(spark, schema, appended),
            make_df(spark, schema, existing_with_anomalies),
        )
        == faults
    )


@pytest.mark.parametrize("held", [0, 2])
@pytest.mark.parametrize("in_kafka", [False, True])
def test_snapshot_separates_existing_and_new_records(
    spark, tmp_path, topic, monkeypatch, in_kafka, held
):
    # Stub the Kafka broker with the folder-backed topic.
    monkeypatch.setattr(KafkaTopic, "read", lambda _: topic.read())
    topic.publish(records(spark, *[make_event()] * held))
    snapshot = (
        KafkaTopic(spark, "broker.example:9092") if in_kafka else topic
    ).snapshot()
    assert collect_tuples(snapshot.read_later()) == []
    message_exprs = (
        "id AS line_id",
        "'1' AS message",
        "now() AS sent_at",
        "id = 1 AS rejected",
    )
    topic.send(spark.range(2).selectExpr(*message_exprs))
    append_parquet_file(
        tmp_path / "topic", TOPIC_RECORDS, [make_record(make_event(), 0, partition=1)]
    )
    append_parquet_file(
        tmp_path / "topic" / "_unfinished",
        TOPIC_RECORDS,
        [make_record(make_event(), 9)],
    )
    assert collect_tuples(snapshot.records, *KAFKA_POSITION_COLUMNS) == [
        (0, offset) for offset in range(held)
    ]
    assert collect_tuples(snapshot.read_later(), *KAFKA_POSITION_COLUMNS) == [
        (0, held),
        (1, 0),
    ]
