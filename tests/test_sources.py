"""Tests for tables, JSON exports, topics and scratch storage."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from pagetide.operators.merges import newest_group
from pagetide.schemas import TOPIC_RECORDS
from pagetide.sources.exports import JsonExport
from pagetide.sources.table import TableSpec
from pagetide.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from pagetide.workspace import (
    materialize,
    release,
    run_concurrently,
    scratch_scope,
    get_shared_root,
)
from tests.building import utc_time, make_df, settings
from tests.comparing import get_physical_plan, collect_tuples

NOTES_SPEC = TableSpec("notes", {"id": "bigint", "text": "string"}, ("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES_SPEC.schema, rows)


def test_create_makes_empty_table_and_rejects_key_mismatch(spark, location):
    assert not NOTES_SPEC.exists(spark, location)
    with pytest.raises(FileNotFoundError):
        NOTES_SPEC.open(spark, location)
    empty_df = NOTES_SPEC.create(spark, location).read()
    assert (empty_df.dtypes, collect_tuples(empty_df)) == (
        list(NOTES_SPEC.schema.items()),
        [],
    )
    with pytest.raises(ValueError, match="another key"):
        replace(NOTES_SPEC, key=("text",)).create(spark, location)


def test_upsert_replaces_rows_by_key_with_snapshot_isolation(spark, location, notes):
    table = NOTES_SPEC.create(spark, location)
    table.seed(notes((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.upsert(notes((2, None), (3, "c")))
    table.seed(notes((9, "too late")))
    assert collect_tuples(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert collect_tuples(snapshot_df) == [(1, "a"), (2, "b")]
    table.replace(notes((4, "d")))
    assert collect_tuples(table.read()) == [(4, "d")]


def test_failed_write_leaves_table_unchanged(spark, location, notes):
    table = NOTES_SPEC.create(spark, location)
    table.upsert(notes((1, "a")))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), 'x') AS text"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == [(1, "a")]
    table.upsert(notes((2, "b")))
    assert collect_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_labelled_write_is_idempotent_after_compaction(spark, location, notes):
    table = replace(NOTES_SPEC, key=()).create(spark, location)
    table.append(notes((1, "a")), label="batch-0")
    table.append(notes((1, "a")), label="batch-1")
    table.compact()
    assert not [path for path in table.commits.superseded() if "batch-1" in path]
    table.append(notes((1, "a")), label="batch-1")
    assert collect_tuples(table.read()) == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError, match="label"):
        table.append(notes(), label="../x")


def test_group_upsert_replaces_all_rows_for_key(spark, location, notes):
    table = replace(NOTES_SPEC, merge=newest_group).create(spark, location)
    table.upsert(notes((1, "a"), (1, "b"), (2, "c"), (2, "d")))
    table.upsert(notes((1, "e")))
    assert collect_tuples(table.read()) == [(1, "e"), (2, "c"), (2, "d")]


def test_small_upsert_to_large_table_is_merged_on_read_then_compacted(
    spark, location, notes
):
    table = NOTES_SPEC.create(spark, location)
    table.seed(
        spark.range(5000).selectExpr("nullif(id, 0) AS id", "md5(string(id)) AS text")
    )
    table.upsert(notes((7, "changed"), (None, "changed"), (-1, "added")).coalesce(1))
    expected = collect_tuples(table.read())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "LeftAnti" in get_physical_plan(table.read())
        assert collect_tuples(table.read()) == expected
    assert len(expected) == 5001 and (7, "changed") in expected

    table.compact()
    compacted_df = table.read()
    assert collect_tuples(compacted_df) == expected
    assert "Exchange" not in get_physical_plan(compacted_df)
    superseded = table.commits.superseded()
    assert len(superseded) == 4 and all(Path(path).exists() for path in superseded)
    assert not [
        name
        for name in compacted_df.inputFiles()
        for path in superseded
        if path in name
    ]


def test_json_export_overwrites_previous_export(spark, location, notes):
    export = JsonExport(spark, location)
    with pytest.raises(FileNotFoundError):
        export.lines()
    export.replace(notes((1, "old")))
    export.replace(notes((2, "né"), (3, None)))
    assert collect_tuples(export.lines()) == [
        ('{"id":2,"text":"né"}',),
        ('{"id":3,"text":null}',),
    ]


def test_converts_between_kafka_rows_and_topic_records(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_row = (None, b"{}", "t", 2, 9, utc_time("30 22:00"))
    records_df = from_kafka(
        make_df(spark, f"{columns}, timestamp timestamp", [kafka_row])
    )
    assert records_df.dtypes == list(TOPIC_RECORDS.items())
    assert collect_tuples(records_df) == [
        (9, 2, "t", utc_time("30 22:00"), None, b"{}")
    ]
    flagged_df = records_df.selectExpr("*", "explode(array(false, true)) AS rejected")
    assert collect_tuples(to_kafka(flagged_df, "pages"), "topic", "key", "value") == [
        ("pages", None, b"{}"),
        ("pages.rejected", None, b"{}"),
    ]


def test_open_topic_dispatches_on_uri_scheme(spark):
    assert open_topic(spark, "s3a://bucket/topic") == FolderTopic(
        spark, "s3a://bucket/topic"
    )
    assert open_topic(spark, "kafka://a.example:1,b.example:2/pages") == KafkaTopic(
        spark, "a.example:1,b.example:2", "pages"
    )


def test_kafka_stream_options_set_batch_limit_and_start_position(spark):
    topic = open_topic(spark, "kafka://a.example:1/pages", failOnDataLoss="false")
    defaults = topic.stream_options()
    assert (defaults["startingOffsets"], defaults["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert int(defaults["maxOffsetsPerTrigger"]) > 0
    options = topic.stream_options("newest", batch_size=7)
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "7",
    )
    assert topic.stream_options({0: 5})["startingOffsets"] == '{"pages": {"0": 5}}'
    assert (
        topic.stream_options(utc_time("01 00:00"))["startingTimestamp"]
        == "1704067200000"
    )


def test_topic_send_is_atomic_and_idempotent_on_retry(spark, location):
    topic = FolderTopic(spark, location)
    columns = ("id AS line_id", "current_timestamp() AS sent_at", "false AS rejected")
    failing_expr = "IF(id = 2, raise_error('lost'), '1') AS message"
    topic.send(spark.range(2).selectExpr(*columns, "'1' AS message"))
    with pytest.raises(PySparkException):
        topic.send(spark.range(3).selectExpr(*columns, failing_expr), "retried")
    for _ in range(2):
        topic.send(spark.range(3).selectExpr(*columns, "'1' AS message"), "retried")
    assert collect_tuples(topic.read(), "record_offset") == [
        (offset,) for offset in range(5)
    ]


def test_only_scratch_tables_are_released(spark, location):
    spark.range(3).write.parquet(location)
    source_df = spark.read.parquet(location)
    retained_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(retained_df)
        release(source_df, retained_df.filter("id > 0"))

    def input_file_exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    assert [input_file_exists(df) for df in (source_df, retained_df, scoped_df)] == [
        True,
        True,
        False,
    ]


def test_materialize_writes_to_shared_root(spark):
    df = materialize(spark.range(3).selectExpr("id", "uuid() AS drawn"))
    assert collect_tuples(df) == collect_tuples(df)
    assert all(
        get_shared_root(spark).removeprefix("file:") in name for name in df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=yarn_context
    )
    assert get_shared_root(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
