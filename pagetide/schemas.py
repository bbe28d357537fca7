"""Explicit schemas for the event and the input tables. Schema inference is never used.

A schema maps column names to Spark SQL types; a nested mapping is a struct.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, "str | Schema"]

# The fields of a page-creation event, with the names and types that the feed publishes.
EVENT: Schema = {
    "$schema": "string",
    "meta": {
        "uri": "string",
        "request_id": "string",
        "id": "string",
        "dt": "timestamp",
        "domain": "string",
        "stream": "string",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    },
    "database": "string",
    "page_id": "string",
    "page_title": "string",
    "page_namespace": "bigint",
    "rev_id": "string",
    "rev_timestamp": "string",
    "rev_sha1": "string",
    "rev_minor_edit": "boolean",
    "rev_len": "bigint",
    "rev_content_model": "string",
    "rev_content_format": "string",
    "performer": {
        "user_text": "string",
        "user_groups": "array<string>",
        "user_is_bot": "boolean",
        "user_id": "bigint",
        "user_registration_dt": "timestamp",
        "user_edit_count": "bigint",
    },
    "page_is_redirect": "boolean",
    "comment": "string",
    "parsedcomment": "string",
}


def column_name(field: str) -> str:
    """Return the column name for a top-level event field."""
    return "schema_uri" if field == "$schema" else field


EVENT_COLUMNS: Schema = {
    column_name(field): data_type for field, data_type in EVENT.items()
}

FEED_LINES: Schema = {
    "line_id": "bigint",
    "connection_id": "bigint",
    "received_at": "timestamp",
    "line_text": "string",
}
TOPIC_RECORDS: Schema = {
    "record_offset": "bigint",
    "record_partition": "bigint",
    "topic": "string",
    "ingest_ts": "timestamp",
    "record_key": "binary",
    "payload": "binary",
}
PAGE_EVENTS: Schema = {"record_id": "bigint", "ingest_ts": "timestamp", **EVENT_COLUMNS}

USERS: Schema = {
    "id": "bigint",
    "name": "string",
    "page_id": "bigint",
    "ingest_ts": "timestamp",
}
PAGES: Schema = {
    "id": "bigint",
    "url": "string",
    "title": "string",
    "domain": "string",
    "namespace": "int",
}

_REQUEST: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "endpoint": "string",
}
LOOKUP_REQUESTS: Schema = {**_REQUEST, "argument": "string"}
REPORT_REQUESTS: Schema = {**_REQUEST, "start_arg": "string", "end_arg": "string"}

_HOUR_RANGE: Schema = {"time_start": "string", "time_end": "string"}
STATS_CREATED_PAGES: Schema = {
    **_HOUR_RANGE,
    "statistics": "array<struct<domain:string,created_pages:bigint>>",
}
STATS_DOMAINS: Schema = {
    **_HOUR_RANGE,
    "statistics": "array<struct<domain:string,created_by_bots:bigint>>",
}
STATS_USERS: Schema = {
    **_HOUR_RANGE,
    "users": "array<struct<user_id:bigint,user_name:string,number_of_pages:bigint,"
    "page_titles:array<string>>>",
}

# Write order of topic records. Partition and offset break ties between ingest timestamps.
RECORD_ORDER = ("ingest_ts", "record_partition", "record_offset")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name}` {to_sql_type(data_type)}" for name, data_type in schema.items()
    )


def to_sql_type(data_type: str | Schema) -> str:
    """Convert a column type or nested schema to a SQL type string for casts and ``from_json``."""
    return data_type if isinstance(data_type, str) else f"struct<{to_ddl(data_type)}>"


def field_paths(schema: Schema) -> list[str]:
    """Return the dotted path of every field, including structs: ``meta``, ``meta.uri``, etc."""
    paths = []
    for name, data_type in schema.items():
        paths.append(name)
        if not isinstance(data_type, str):
            paths.extend(f"{name}.{path}" for path in field_paths(data_type))
    return paths


def prune_schema(schema: Schema, paths: Iterable[str]) -> Schema:
    """Prune ``schema`` to the fields at the given dotted paths."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return {
        name: prune_schema(schema[name], subpaths) if all(subpaths) else schema[name]
        for name, subpaths in subpaths_by_field.items()
    }
