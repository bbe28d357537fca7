"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends return ``schemas.TOPIC_RECORDS`` rows, so jobs can read either one. Each topic
has a companion dead-letter topic for rejected messages.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, map_from_arrays, when

from pagetide.functions.clock import as_utc
from pagetide.operators.ranking import add_row_numbers_by_id
from pagetide.schemas import TOPIC_RECORDS, Schema
from pagetide.sources.folders import Folder
from pagetide.sources.inputs import create_empty_df, read_parquet, stream_parquet
from pagetide.workspace import materialize

TOPIC_NAME = "page_create"
# Partition assigned to the records that this library appends to a folder topic.
DEFAULT_PARTITION = 0
KAFKA_RECORDS_PER_CORE = 500_000

EARLIEST = "earliest"
NEWEST = "newest"
# EARLIEST, NEWEST, a timestamp (each partition's first record at or after it), or per-partition
# offsets. Only applies when a stream first starts; a restart resumes from its checkpoint.
StartPosition = str | datetime | Mapping[int, int]

_DEAD_LETTER_SUFFIX = ".rejected"
_KAFKA_SCHEME = "kafka://"
_RECORDS_WITH_LINE_ID: Schema = {**TOPIC_RECORDS, "line_id": "bigint"}
_SEGMENT_READ_OPTIONS = {"recursiveFileLookup": "true"}
# Segment names are segment.<next accepted offset>.<next rejected offset>.<write label>.
_SEGMENT_PATTERN = re.compile(r"segment\.(\d+)\.(\d+)\.([\w-]+)")
_START_OFFSETS_FILE = "start_offsets.json"


def to_topic_records(
    df: DataFrame, message: str, offset: str, sent_at: str, *extra_cols: str
) -> DataFrame:
    """Build keyless records from SQL expressions, encoding ``message`` as UTF-8 bytes."""
    return df.selectExpr(
        f"bigint({offset}) AS record_offset",
        f"{DEFAULT_PARTITION}L AS record_partition",
        f"'{TOPIC_NAME}' AS topic",
        f"{sent_at} AS ingest_ts",
        "binary(NULL) AS record_key",
        f"binary({message}) AS payload",
        *extra_cols,
    )


def get_max_offsets(records: DataFrame) -> dict[int, int]:
    """Return the maximum offset per partition, omitting partitions that have no offsets."""
    with_offsets = records.filter("record_offset IS NOT NULL")
    return dict(with_offsets.groupBy("record_partition").max("record_offset").collect())


@dataclass(frozen=True)
class Snapshot:
    """A topic's ``records`` at a point in time. ``read_later`` returns those added since."""

    records: DataFrame
    read_later: Callable[[], DataFrame]


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports concurrent readers and a single writer.

    Each write is staged in a hidden directory and committed by renaming it. Readers never see
    partial writes as long as renames are atomic, which Spark's checkpoints also require.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Create an empty topic if it does not exist."""
        self._folder().make()

    def read(self, with_lines: bool = False) -> DataFrame:
        """Read all accepted records. ``with_lines`` adds each record's source ``line_id``."""
        return self._read(with_lines, rejected=False)

    def snapshot(self) -> Snapshot:
        """Take a snapshot of the topic. Reading later records scans only the new files."""
        self.create()
        initial_writes = self._finished_writes()

        def read_new_records() -> DataFrame:
            new_writes = sorted(self._finished_writes() - initial_writes)
            dfs = (
                replace(self, path=f"{self.path}/{name}").read() for name in new_writes
            )
            return reduce(
                DataFrame.unionByName, dfs, create_empty_df(self.spark, TOPIC_RECORDS)
            )

        return Snapshot(self.read(), read_new_records)

    def dead_letters(self, with_lines: bool = False) -> DataFrame:
        """Read all rejected records, which have their own offset sequence."""
        return self._read(with_lines, rejected=True)

    def stream(
        self,
        start: StartPosition = EARLIEST,
        batch_size: int | None = None,
        progress: str | None = None,
    ) -> DataFrame:
        """Stream records from ``start`` in micro-batches of at most ``batch_size`` files.

        Unless ``start`` is ``EARLIEST``, the start offsets are saved in the ``progress`` directory.
        """
        self.create()
        options = {**_SEGMENT_READ_OPTIONS, **self.options}
        all_records = stream_parquet(
            self.spark, self.path, TOPIC_RECORDS, batch_size, **options
        )
        records = all_records.filter(~_is_rejected())
        if offsets := self._first_offsets(start, progress):
            offset_map = map_from_arrays(
                lit(list(offsets)), lit(list(offsets.values()))
            )
            before_start = col("record_offset") < offset_map[col("record_partition")]
            return records.filter(~before_start.eqNullSafe(True))
        return records

    def send(self, messages: DataFrame, label: str | None = None) -> None:
        """Append ``messages`` at the next offsets, unless ``label`` was already committed.

        ``messages`` must have a unique ``line_id``, which determines their order, a ``message``,
        a ``sent_at`` timestamp and a ``rejected`` flag.
        """
        segments = self._segments()
        if any(segment[3] == label for segment in segments):
            return
        end_offsets = self._ends(segments)
        offset = f"IF(rejected, {end_offsets[True]}, {end_offsets[False]}) + list_position - 1"
        numbered = add_row_numbers_by_id(messages, "rejected", "line_id")
        records = to_topic_records(
            numbered, "message", offset, "sent_at", "line_id", "rejected"
        )
        self._add_segment(
            records.withColumn("topic", _destination_topic(TOPIC_NAME)),
            end_offsets,
            label,
        )

    def publish(self, records: DataFrame) -> None:
        """Append records with their existing partitions and offsets, e.g. for a copy or replay."""
        flagged = records.withColumn("rejected", _is_rejected())
        self._add_segment(flagged, self._ends(self._segments()), label=None)

    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _read(self, with_lines: bool, rejected: bool) -> DataFrame:
        schema = _RECORDS_WITH_LINE_ID if with_lines else TOPIC_RECORDS
        records = read_parquet(self.spark, self.path, schema, **_SEGMENT_READ_OPTIONS)
        return records.filter(_is_rejected() == rejected)

    def _finished_writes(self) -> set[str]:
        return {
            name for name in self._folder().names() if not name.startswith(("_", "."))
        }

    def _segments(self) -> list[re.Match]:
        return list(
            filter(None, map(_SEGMENT_PATTERN.fullmatch, self._folder().names()))
        )

    def _ends(self, segments: list[re.Match]) -> list[int]:
        """Return the next accepted and rejected offsets. Scans files only if no segment exists."""
        if segments:
            return [
                max(int(segment[group]) for segment in segments) for group in (1, 2)
            ]
        return self._ends_in(self.path, [0, 0]) if self._folder().names() else [0, 0]

    def _ends_in(self, path: str, min_offsets: list[int]) -> list[int]:
        df = read_parquet(self.spark, path, TOPIC_RECORDS, **_SEGMENT_READ_OPTIONS)
        end_offsets = (
            greatest(
                F.max(when(_is_rejected() == rejected, df.record_offset)) + 1,
                lit(min_offset),
            )
            for rejected, min_offset in zip((False, True), min_offsets)
        )
        return list(
            df.filter(f"record_partition = {DEFAULT_PARTITION}")
            .agg(*end_offsets)
            .first()
        )

    def _add_segment(
        self, records: DataFrame, end_offsets: list[int], label: str | None
    ) -> None:
        attempt_id = uuid.uuid4().hex
        records.write.parquet(
            f"{self.path}/_{attempt_id}/records", partitionBy="rejected"
        )
        accepted_end, rejected_end = self._ends_in(
            f"{self.path}/_{attempt_id}/records", end_offsets
        )
        self._folder().rename(
            f"_{attempt_id}",
            f"segment.{accepted_end}.{rejected_end}.{label or attempt_id}",
        )

    def _first_offsets(
        self, start: StartPosition, progress: str | None
    ) -> Mapping[int, int]:
        progress_dir = Folder(self.spark, progress) if progress else None
        if progress_dir and progress_dir.has(_START_OFFSETS_FILE):
            return dict(json.loads(progress_dir.read_text(_START_OFFSETS_FILE)))
        if start == EARLIEST:
            return {}
        if not progress_dir:
            raise ValueError(
                "Name a progress folder, so that a restart begins at the same place."
            )
        offsets = dict(start) if isinstance(start, Mapping) else self._offsets_at(start)
        progress_dir.write_text(
            _START_OFFSETS_FILE, json.dumps(sorted(offsets.items()))
        )
        return offsets

    def _offsets_at(self, start: str | datetime) -> dict[int, int]:
        in_range = lit(False) if start == NEWEST else col("ingest_ts") >= as_utc(start)
        offset = col("record_offset")
        start_offset = coalesce(F.min(when(in_range, offset)), F.max(offset) + 1)
        return dict(self.read().groupBy("record_partition").agg(start_offset).collect())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Kafka assigns each record's partition, offset and timestamp. Delivery is at-least-once.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Do nothing, since topics are created on the broker."""

    def read(self) -> DataFrame:
        """Read all records in the topic."""
        return from_kafka(self.spark.read.load(format="kafka", **self._reading()))

    def snapshot(self) -> Snapshot:
        """Take a snapshot by filtering on offsets, since each read runs to the end of the topic."""
        max_offsets = get_max_offsets(self.read())
        arrays = (
            lit(list(items)).cast("array<bigint>")
            for items in (max_offsets, max_offsets.values())
        )
        max_offset = map_from_arrays(*arrays)[col("record_partition")]
        in_snapshot = (col("record_offset") <= max_offset).eqNullSafe(True)
        return Snapshot(
            self.read().filter(in_snapshot),
            lambda: materialize(self.read().filter(~in_snapshot)),
        )

    def dead_letters(self) -> DataFrame:
        """Read all records in the dead-letter topic."""
        return replace(self, name=self.name + _DEAD_LETTER_SUFFIX).read()

    def stream(
        self,
        start: StartPosition = EARLIEST,
        batch_size: int | None = None,
        progress: str | None = None,
    ) -> DataFrame:
        """Stream records from ``start``. ``progress`` is unused: Spark checkpoints the offsets."""
        options = self.stream_options(start, batch_size)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def stream_options(
        self, start: StartPosition = EARLIEST, batch_size: int | None = None
    ) -> dict:
        """Build the source options. ``batch_size`` overrides the default record limit per batch."""
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(round(as_utc(start).timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        elif isinstance(start, Mapping):
            start_options = {"startingOffsets": json.dumps({self.name: dict(start)})}
        else:
            start_options = {
                "startingOffsets": {EARLIEST: "earliest", NEWEST: "latest"}[start]
            }
        max_records = (
            batch_size
            or KAFKA_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            **start_options,
            "maxOffsetsPerTrigger": str(max_records),
            **self._reading(),
        }

    def send(self, messages: DataFrame, label: str | None = None) -> None:
        """Append ``messages``; those flagged ``rejected`` go to ``<name>.rejected``."""
        self._write(
            to_topic_records(messages, "message", "NULL", "sent_at", "rejected")
        )

    def publish(self, records: DataFrame) -> None:
        """Append a batch of records."""
        self._write(records.withColumn("rejected", lit(False)))

    def _write(self, records: DataFrame) -> None:
        to_kafka(records, self.name).write.save(format="kafka", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _reading(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            # Split large Kafka partitions across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection(),
        }


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str, **options: str) -> Topic:
    """Open the topic at ``uri``: either ``kafka://HOST:PORT[,HOST:PORT]/NAME`` or a directory.

    ``options`` are passed through to the Spark source and override this module's defaults.
    """
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, uri, options)
    servers, _, topic_name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, topic_name or TOPIC_NAME, options)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return df.selectExpr(
        "offset AS record_offset",
        "bigint(partition) AS record_partition",
        "topic",
        "timestamp AS ingest_ts",
        "key AS record_key",
        "value AS payload",
    )


def to_kafka(records: DataFrame, topic_name: str) -> DataFrame:
    """Convert records to the Kafka sink schema, routing them by their ``rejected`` flag."""
    routed = records.withColumn("topic", _destination_topic(topic_name))
    return routed.selectExpr("topic", "record_key AS key", "payload AS value")


def _destination_topic(topic_name: str) -> Column:
    return when(col("rejected"), topic_name + _DEAD_LETTER_SUFFIX).otherwise(topic_name)


def _is_rejected() -> Column:
    return col("topic").endswith(_DEAD_LETTER_SUFFIX)
