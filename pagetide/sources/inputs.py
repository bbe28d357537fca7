"""Readers for input tables, each stored as a Parquet file or directory ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import schemas
from pagetide.schemas import Schema, to_ddl, to_sql_type
from pagetide.sources.folders import Folder

INPUT_SCHEMAS: dict[str, Schema] = {
    "feed_lines": schemas.FEED_LINES,
    "topic_records": schemas.TOPIC_RECORDS,
    "page_events": schemas.PAGE_EVENTS,
    "stored_users": schemas.USERS,
    "stored_pages": schemas.PAGES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "report_requests": schemas.REPORT_REQUESTS,
    "stats_created_pages": schemas.STATS_CREATED_PAGES,
    "stats_domains": schemas.STATS_DOMAINS,
    "stats_users": schemas.STATS_USERS,
}

_BATCH_BYTES_PER_CORE = 1 << 30
# By default, the file source ignores files more than a week older than the newest one.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame with its declared schema."""
    return read_parquet(
        spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame with its declared schema."""
    return stream_parquet(
        spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"NULL::{to_sql_type(dtype)} AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a batch DataFrame."""
    return spark.read.schema(to_ddl(schema)).options(**options).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream files from a Parquet directory as they arrive, or stream a single file.

    Each micro-batch is limited to ``max_files`` files, or by default to about 1 GiB per core,
    so a failure reprocesses one batch rather than the whole backlog.
    """
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob matching this file.
        parent, sep, name = path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}"
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.options(**{**_NO_FILE_AGE_LIMIT, **rate_limit, **options}).parquet(
        path
    )
