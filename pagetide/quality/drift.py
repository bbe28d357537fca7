"""Schema drift detection between observed payloads and the declared event schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from pagetide.events.codec import PAYLOAD_TEXT
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.json_text import with_parsed_json
from pagetide.schemas import EVENT, field_paths

_STRUCT_FIELDS = [
    name for name, field_type in EVENT.items() if not isinstance(field_type, str)
]
_MEMBERS_TYPE = "map<string, string>"

# "7" and 7 are indistinguishable when parsed as strings. Prefix every JSON string, including
# keys, with a marker before parsing so that a value's first character identifies its type.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_JSON_TYPE_BY_CODE = {
    _STRING_MARKER: "string",
    "0": "number",
    "t": "boolean",
    "[": "array",
    "{": "object",
    "n": "null",
}
# Encodes each value's type as one character, a key of _JSON_TYPE_BY_CODE.
_TYPE_CODES_SQL = """translate(
    array_join(transform(map_values(members), text -> left(text, 1)), '', 'n'),
    '-123456789f',
    '0000000000t')"""


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Profile the observed payload fields by path and JSON type.

    Reports whether each field is declared, its record count, and when it was first and last seen.
    Only top-level keys and the immediate keys of declared structs are inspected.
    """
    fields_sql = "array_distinct(arrays_zip(keys, split(initials, '')))"
    type_map_args = ", ".join(
        f"'{code}', '{json_type}'" for code, json_type in _JSON_TYPE_BY_CODE.items()
    )
    return (
        _count_observed_schemas(records)
        .selectExpr("*", f"inline({fields_sql}) AS (key, initial)")
        .selectExpr(
            "*",
            "prefix || substr(key, 2) AS path",
            f"map({type_map_args})[initial] AS json_type",
        )
        .groupBy(
            "path", "json_type", col("path").isin(field_paths(EVENT)).alias("declared")
        )
        .agg(
            *named_exprs(
                records="sum(records)",
                first_seen="min(earliest)",
                last_seen="max(latest)",
            )
        )
    )


def _count_observed_schemas(records: DataFrame) -> DataFrame:
    """Count records per distinct schema of the event and its structs (a low-cardinality result)."""
    marked_payload = regexp_replace(
        expr(PAYLOAD_TEXT), _JSON_STRING, f'"{_STRING_MARKER}$1"'
    )
    stack_rows = ["'', event"]
    stack_rows += [
        f"'{name}.', from_json(event['{_STRING_MARKER}{name}'], '{_MEMBERS_TYPE}')"
        for name in _STRUCT_FIELDS
    ]
    return (
        with_parsed_json(records, "event", marked_payload, _MEMBERS_TYPE)
        .selectExpr(
            "ingest_ts",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (prefix, members)",
        )
        .filter("size(members) > 0")
        .groupBy(
            "prefix", *named_exprs(keys="map_keys(members)", initials=_TYPE_CODES_SQL)
        )
        .agg(
            *named_exprs(
                records="count(*)", earliest="min(ingest_ts)", latest="max(ingest_ts)"
            )
        )
    )
