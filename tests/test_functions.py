"""Tests for time, JSON, argument parsing and ordered aggregate column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, expr, struct

from pagetide.functions import clock, parsing
from pagetide.functions.aggregates import (
    concat_ordered_lists,
    latest_non_null,
    collect_sorted_list,
)
from pagetide.functions.json_text import is_json
from pagetide.sources.exports import as_json
from tests.building import utc_time, make_df
from tests.comparing import collect_tuples


def evaluate_column(spark, data_type: str, values, column) -> dict:
    """Load ``values`` into column ``x`` and map each value to the result of ``column``."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("x", column)))


def test_epoch_milliseconds_format_as_utc_truncated_to_seconds(spark):
    expected = {
        0: "1970-01-01 00:00:00",
        -1: "1969-12-31 23:59:59",
        1704067199999: "2023-12-31 23:59:59",
        253402300799999: "9999-12-31 23:59:59",
        None: None,
    }
    assert (
        evaluate_column(spark, "bigint", expected, clock.epoch_ms_to_string("x"))
        == expected
    )


def test_hours_and_dates_use_utc_and_support_pre_epoch_timestamps(spark):
    end_of_day = utc_time("30 23:59:59.999999")
    pre_epoch = clock.EPOCH - timedelta(microseconds=1)
    time_parts = struct(
        clock.period_start("x", clock.HOUR).alias("start"),
        clock.period_number("x", clock.HOUR).alias("hour"),
        clock.utc_date("x").alias("date"),
    )
    assert evaluate_column(spark, "timestamp", [end_of_day, pre_epoch], time_parts) == {
        end_of_day: {
            "start": utc_time("30 23:00"),
            "hour": clock.to_epoch_hour(end_of_day),
            "date": end_of_day.date(),
        },
        pre_epoch: {
            "start": clock.EPOCH - clock.HOUR,
            "hour": -1,
            "date": date(1969, 12, 31),
        },
    }


def test_naive_datetime_is_treated_as_utc():
    tz_aware = datetime(2024, 1, 31, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert clock.as_utc(datetime(2024, 1, 31, 2, 30)) == tz_aware
    assert clock.epoch_hour_to_datetime(clock.to_epoch_hour(tz_aware)) == utc_time(
        "31 02:00"
    )


def test_is_json_requires_one_complete_value_of_any_type(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} ',
        "[]",
        "null",
        "-1.5e3",
        '"text"',
        "true",
    ]
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} {}",
        "{},{}",
        '{},"a":{}',
        "1,2",
        "{'a': 1}",
        "[1,]",
    ]
    invalid += ["NaN", "01", "nul", '"a\tb"', '"\\x"', '{}],"closed":true}', "[1]]"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate_column(spark, "string", expected, is_json(col("x"))) == expected


def test_json_export_preserves_nulls_and_unicode_with_minimal_escaping(spark):
    df = make_df(
        spark, "id bigint, title string, url string", [(7, 'é😀/"\\\n\x01', None)]
    )
    assert collect_tuples(as_json(df)) == [
        ('{"id":7,"title":"é😀/\\"\\\\\\n\\u0001","url":null}',)
    ]


def test_ids_are_ascii_digits_within_64_bits(spark):
    expected = {"7": 7, "007": 7, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        [None, "", "+7", "-7", " 7", "7\n", "7.0", "²", "٣", str(2**63)]
    )
    assert (
        evaluate_column(spark, "string", expected, parsing.parse_id_argument("x"))
        == expected
    )


def test_page_ids_may_be_signed(spark):
    expected = {
        "+7": 7,
        "-7": -7,
        str(-(2**63)): -(2**63),
        "+": None,
        "--7": None,
        "1e3": None,
    }
    assert (
        evaluate_column(spark, "string", expected, parsing.parse_signed_integer("x"))
        == expected
    )


def test_time_arguments_require_valid_timestamps_in_strict_format(spark):
    invalid = ["2024-02-30T00:00:00Z", "2024-01-25T24:00:00Z", "2024-01-25T09:00:60Z"]
    invalid += ["2024-01-25", "2024-01-25T09:00:00+00:00", "2024-01-25T09:00:00.5Z"]
    invalid += ["2024-1-25T09:00:00Z", "0000-01-01T00:00:00Z", "2024-01-25t09:00:00z"]
    expected = {"2024-01-25T09:00:00Z": utc_time("25 09:00")} | dict.fromkeys(invalid)
    assert (
        evaluate_column(spark, "string", expected, parsing.parse_time_argument("x"))
        == expected
    )


def test_ordered_aggregates_do_not_depend_on_partitioning(spark):
    values = [(1, "b"), (2, "c"), (2, "a"), (3, None), (0, "b")]
    df = make_df(spark, "place int, text string", values).repartition(3)
    partial_aggs = df.groupBy(expr("place div 2 AS half")).agg(
        collect_sorted_list("text", ["place"]).alias("piece")
    )
    global_aggs = df.agg(
        latest_non_null("text", ["place"]), collect_sorted_list("text", ["place"])
    )
    assert collect_tuples(global_aggs) == [("c", ["b", "b", "a", "c", None])]
    assert collect_tuples(
        partial_aggs.agg(concat_ordered_lists("piece", ["half"]))
    ) == [(["b", "b", "a", "c", None],)]
