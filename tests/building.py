"""Builders for small test inputs. All sites, users and pages are fictional."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.schemas import PAGE_EVENTS, TOPIC_RECORDS, Schema, to_ddl
from pagetide.sources.inputs import INPUT_SCHEMAS, input_path
from pagetide.streaming.runner import StreamRunner


def utc_time(text: str) -> datetime:
    """Parse a day and time such as ``30 21:15`` into a UTC datetime in January 2024."""
    return datetime.fromisoformat(f"2024-01-{text}").replace(tzinfo=timezone.utc)


def make_event(
    time: datetime | str | None = utc_time("30 21:15"),
    domain: str | None = "a.example",
    user: int | str | None = 1,
    name: str | None = "Ada",
    bot: bool | str | None = False,
    title: str | None = "Title",
    event_id: str | None = None,
    **fields,
) -> dict:
    """Build an event with the fields that most jobs read."""
    return {
        "meta": {"id": event_id, "dt": time, "domain": domain},
        "performer": {"user_id": user, "user_text": name, "user_is_bot": bot},
        "page_id": "1",
        "page_title": title,
        **fields,
    }


def encode_payload(
    payload: dict | str | bytes | None, ensure_ascii: bool = False
) -> bytes | None:
    """Encode a dict as JSON bytes or a string as UTF-8; return bytes and ``None`` unchanged."""
    if isinstance(payload, dict):
        payload = json.dumps(
            payload, default=datetime.isoformat, ensure_ascii=ensure_ascii
        )
    return payload.encode() if isinstance(payload, str) else payload


def make_record(
    payload, offset: int, sent: datetime = utc_time("30 22:00"), partition: int = 0
) -> dict:
    """Build a topic record containing ``payload``."""
    return {
        "record_offset": offset,
        "record_partition": partition,
        "topic": "page_create",
        "ingest_ts": sent,
        "payload": encode_payload(payload),
    }


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or from tuples in column order."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def records(spark: SparkSession, *payloads) -> DataFrame:
    """Build a DataFrame of topic records with offsets starting at 0."""
    return make_df(
        spark,
        TOPIC_RECORDS,
        (make_record(payload, i) for i, payload in enumerate(payloads)),
    )


def archive(spark: SparkSession, *events: dict) -> DataFrame:
    """Build a DataFrame of archived events; ``record_id`` defaults to the event's index."""
    rows = (
        {"record_id": i, "ingest_ts": utc_time("30 22:00"), **event}
        for i, event in enumerate(events)
    )
    return make_df(spark, PAGE_EVENTS, rows)


def append_parquet_file(
    folder: Path, schema: Schema, rows: Iterable[dict | tuple]
) -> str:
    """Add one Parquet file to ``folder``, as a producer would, and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    # Streams ignore hidden files, so writing one and renaming it prevents partial reads.
    pq.write_table(_to_arrow_table(schema, rows), folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)
    return str(folder)


def simulate_crash_before_commit(runner: StreamRunner) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash after writing its output."""
    for commits_dir in Path(runner.progress).glob("*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_inputs(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write each input table as a single file, and return the folder's path."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(INPUT_SCHEMAS[name], rows), input_path(str(folder), name)
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of the block."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_arrow_table(schema: Schema | str, rows: Iterable[dict | tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))
