"""Strict JSON parsing on top of ``from_json``.

``from_json`` ignores anything after the first value and tries to recover from syntax errors.
To detect both, the text is embedded in an array inside a wrapper object. The parser reaches the
trailing sentinel field only if the text is complete, and extra fields mean it escaped the array.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

# Randomized so that input text cannot spoof the sentinel.
_SENTINEL_FIELD = f"closed_{uuid.uuid4().hex[:12]}"
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "trouble",
}
# Matches a JSON string and captures its content in group 1.
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_object(*columns: Column | str) -> Column:
    """Serialize columns to compact JSON, preserving nulls, non-ASCII text and microseconds."""
    return to_json(struct(*columns), JSON_WRITE_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type. The result is never null.

    Only a single value is valid both as an object member's value and as the contents of an array.
    """
    return _parses_when_wrapped(text, "", "") & _parses_when_wrapped(text, "[", "]")


def with_parsed_json(
    df: DataFrame, name: str, text: Column, value_type: str
) -> DataFrame:
    """Add ``text`` parsed as ``value_type``, or null unless it is exactly one value of that type.

    A mistyped field becomes null without affecting the others. Clean input is parsed once; only
    records that the parser flags as corrupt get a separate syntax check.
    """
    # Parsing the wrapper as a map keeps every key, including duplicates, exposing injected keys.
    outer_schema = f"{_SENTINEL_FIELD} map<string, array<{value_type}>>, trouble string"
    outer_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":'),
        _wrap_with_sentinel(text, "[", "]", "[]"),
        lit("}"),
    )
    wrapper = f"{name}.{_SENTINEL_FIELD}"
    has_expected_keys = f"map_keys({wrapper}) = array('items', '{_SENTINEL_FIELD}')"
    is_complete = expr(f"{has_expected_keys} AND array_size({wrapper}.items) = 1")
    is_well_formed = expr(f"{name}.trouble IS NULL") | _parses_when_wrapped(
        text, "[", "]"
    )
    parsed = with_non_inlined_column(
        df, name, from_json(outer_json, outer_schema, _JSON_READ_OPTIONS)
    )
    value = when(is_complete & is_well_formed, expr(f"{wrapper}.items[0]"))
    return with_non_inlined_column(parsed, name, value)


def parse_valid_json(text: Column, value_type: str) -> Column:
    """Parse ``text`` as ``value_type``, assuming it is a single valid JSON value."""
    return from_json(text, value_type, _JSON_READ_OPTIONS)


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent the optimizer from inlining it downstream."""
    # Filters cannot be pushed below a generator. Below a projection, each would recompute the value.
    return df.withColumn(name, explode(array(value)))


def variant_as(variant: str, spark_type: str) -> Column:
    """Cast a variant to ``STRING`` or ``BIGINT``, returning null unless it has exactly that type."""
    type_matches = f"schema_of_variant({variant}) = '{spark_type}'"
    return expr(f"IF({type_matches}, try_cast({variant} AS {spark_type}), NULL)")


def _parses_when_wrapped(text: Column, prefix: str, suffix: str) -> Column:
    wrapper = from_json(
        _wrap_with_sentinel(text, prefix, suffix),
        f"{_SENTINEL_FIELD} boolean",
        _JSON_READ_OPTIONS,
    )
    return wrapper[_SENTINEL_FIELD].isNotNull()


def _wrap_with_sentinel(
    text: Column, prefix: str, suffix: str, sentinel_value: str = "true"
) -> Column:
    return concat(
        lit(f'{{"items":{prefix}'),
        text,
        lit(f'{suffix},"{_SENTINEL_FIELD}":{sentinel_value}}}'),
    )
