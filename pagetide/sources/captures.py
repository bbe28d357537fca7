"""Raw text captures of the feed, with one completed file per connection."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pagetide.operators.joins import skew_aware_join, materialize_for_size_stats
from pagetide.operators.ranking import add_row_numbers
from pagetide.schemas import FEED_LINES
from pagetide.sources.folders import Folder
from pagetide.sources.inputs import create_empty_df, read_parquet


def import_captures(spark: SparkSession, text_path: str, feed_path: str) -> None:
    """Append capture files that have not been imported yet to the feed lines at ``feed_path``.

    Each connection is identified by its file name. Line ids continue from the current maximum
    and are assigned in file name order. The file modification time is used as a proxy for the
    time its lines were received.
    """
    existing_files = Folder(spark, feed_path).names()
    feed = (
        read_parquet(spark, feed_path, FEED_LINES)
        if existing_files
        else create_empty_df(spark, FEED_LINES)
    )
    (last_id,) = feed.selectExpr("coalesce(max(line_id), 0)").first()
    raw_lines = spark.read.text(text_path).selectExpr(
        "value AS line_text",
        "xxhash64(_metadata.file_name) AS connection_id",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        f"{last_id}L AS last_id",
    )
    imported_ids = materialize_for_size_stats(feed.select("connection_id").distinct())
    new_lines = skew_aware_join(
        raw_lines, imported_ids, ["connection_id"], ["split_start"], "left_anti"
    )
    numbered_lines = add_row_numbers(
        new_lines, ["last_id"], ["file", "split_start", "place"]
    ).selectExpr(
        "last_id + list_position AS line_id",
        "connection_id",
        "received_at",
        "line_text",
    )
    numbered_lines.write.parquet(feed_path, mode="append")
