"""Encode and decode events between JSON payloads and typed columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, when

from pagetide.functions.json_text import (
    JSON_STRING_PATTERN,
    json_object,
    parse_valid_json,
    with_non_inlined_column,
    with_parsed_json,
)
from pagetide.operators.ranking import top_k_per_group
from pagetide.schemas import EVENT, Schema, column_name, to_sql_type
from pagetide.sources.topic import to_topic_records

PAYLOAD_TEXT = "CAST(payload AS string)"

_PARSED_EVENT_COL = "_event"
# Require ISO 8601 with a time zone. Spark also accepts numbers, bare dates and local times.
_ISO_TIMESTAMP_PATTERN = (
    r"\A[+-]?\d{4,6}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"(?<=T\d\d:\d\d)(?!:)"

# For string fields, the parser coerces objects, arrays and booleans to text and reformats numbers.
# A record with a possibly coerced value is parsed a second time, after all its strings and
# numbers have been rewritten as strings with a marker prefix.
_DECIMAL_PATTERN = r"\A-?\d+\.\d+(E-?\d+)?\z"
# This runs on every string field, so cheap comparisons short-circuit the regex for most values.
_MAYBE_COERCED_SQL = f"""startswith(text, '{{') OR startswith(text, '[')
    OR text IN ('true', 'false', '0', '"Infinity"', '"-Infinity"')
    OR (text < ':' AND contains(text, '.') AND text RLIKE r'{_DECIMAL_PATTERN}')"""
_STRING_OR_NUMBER_PATTERN = rf"{JSON_STRING_PATTERN}|(-?\d[\d.eE+-]*+)"
_STRING_MARKER = "s"
_MARKED_EVENT_COL = "_marked_event"
_TEXT_TYPES = ("string", "array<string>")


def decode_events(records: DataFrame, schema: Schema = EVENT) -> DataFrame:
    """Parse ``payload`` into typed columns and add an ``intact`` flag, in batch or streaming.

    ``schema`` may be any subset of the event schema; the parser skips all other fields. Missing
    or mistyped fields and array elements become null, and a number in a string field keeps its
    original text. If the payload is not one complete JSON object, ``intact`` is false and every
    field is null. Invalid UTF-8 bytes within a string are decoded as replacement characters.
    """
    parsed = with_parsed_json(
        records,
        _PARSED_EVENT_COL,
        F.expr(PAYLOAD_TEXT),
        to_sql_type(_to_parser_type(schema)),
    )
    columns = (
        f"{_validated_field_sql((name,), dtype)} AS {column_name(name)}"
        for name, dtype in schema.items()
    )
    return with_non_inlined_column(
        parsed, _MARKED_EVENT_COL, _parse_marked_event(schema)
    ).selectExpr(
        f"* EXCEPT ({_PARSED_EVENT_COL}, {_MARKED_EVENT_COL})",
        *columns,
        f"{_PARSED_EVENT_COL} IS NOT NULL AS intact",
    )


def event_to_json() -> Column:
    """Serialize the typed event columns to JSON that round-trips through ``decode_events``."""
    return json_object(*(col(column_name(field)).alias(field) for field in EVENT))


def encode_events(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive and encode it as topic records, with ``record_id`` as the offset."""
    # For rows this wide, taking the top row per key is much cheaper than dropDuplicates' aggregation.
    deduplicated = top_k_per_group(archive, ["record_id"], ["ingest_ts"], 1).withColumn(
        "message", event_to_json()
    )
    return to_topic_records(deduplicated, "message", "record_id", "ingest_ts")


def _to_parser_type(dtype: str | Schema) -> str | Schema:
    """Return the JSON parser's read type. Timestamps are read as strings and validated later."""
    if isinstance(dtype, str):
        return "string" if dtype == "timestamp" else dtype
    return {name: _to_parser_type(child_type) for name, child_type in dtype.items()}


def _validated_field_sql(path: tuple[str, ...], dtype: str | Schema) -> str:
    """Build SQL for one parsed field, nulling out invalid values that the parser accepted."""
    value = _field_path_sql(_PARSED_EVENT_COL, path)
    marked = _field_path_sql(_MARKED_EVENT_COL, path, _STRING_MARKER)
    if dtype == "timestamp":
        with_seconds = f"regexp_replace({value}, r'{_MISSING_SECONDS_PATTERN}', ':00')"
        timestamp = f"coalesce(try_cast({value} AS timestamp), try_cast({with_seconds} AS timestamp))"
        return f"IF({value} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {timestamp}, NULL)"
    if dtype == "string":
        return f"IF({_MARKED_EVENT_COL} IS NULL, {value}, {_strip_marker_sql(marked)})"
    if dtype == "array<string>":
        return f"IF({_MARKED_EVENT_COL} IS NULL, {value}, transform({marked}, item -> {_strip_marker_sql('item')}))"
    if isinstance(dtype, str):
        return value
    pairs = (
        f"'{name}', {_validated_field_sql((*path, name), child_type)}"
        for name, child_type in dtype.items()
    )
    return f"IF({value} IS NULL, NULL, named_struct({', '.join(pairs)}))"


def _parse_marked_event(schema: Schema) -> Column:
    """Reparse string fields with markers if any may have been coerced; otherwise return null."""
    string_arrays = ", ".join(_string_array_exprs(schema))
    if not string_arrays:
        return lit(None)
    marked = regexp_replace(
        F.expr(PAYLOAD_TEXT), _STRING_OR_NUMBER_PATTERN, f'"{_STRING_MARKER}$1$2"'
    )
    maybe_coerced = F.expr(
        f"exists(concat({string_arrays}), text -> {_MAYBE_COERCED_SQL})"
    )
    return when(
        maybe_coerced,
        parse_valid_json(marked, to_sql_type(_build_marked_schema(schema))),
    )


def _build_marked_schema(schema: Schema) -> Schema:
    return {
        _STRING_MARKER
        + name: dtype if isinstance(dtype, str) else _build_marked_schema(dtype)
        for name, dtype in schema.items()
        if dtype in _TEXT_TYPES or not isinstance(dtype, str)
    }


def _string_array_exprs(schema: Schema, path: tuple[str, ...] = ()) -> Iterator[str]:
    """Yield SQL array expressions that together cover every string value in the parsed event."""
    if scalars := [
        _field_path_sql(_PARSED_EVENT_COL, (*path, name))
        for name in schema
        if schema[name] == "string"
    ]:
        yield f"array({', '.join(scalars)})"
    for name, dtype in schema.items():
        if dtype == "array<string>":
            yield f"coalesce({_field_path_sql(_PARSED_EVENT_COL, (*path, name))}, array())"
        elif not isinstance(dtype, str):
            yield from _string_array_exprs(dtype, (*path, name))


def _field_path_sql(event_col: str, path: tuple[str, ...], prefix: str = "") -> str:
    return event_col + "".join(f".`{prefix}{name}`" for name in path)


def _strip_marker_sql(expr: str) -> str:
    return f"IF(startswith({expr}, '{_STRING_MARKER}'), substr({expr}, 2), NULL)"
