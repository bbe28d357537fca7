"""Strict parsers for numbers and timestamps in string columns. Invalid input becomes null.

A plain cast accepts padding, fractions and partial dates, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted formats for id and timestamp arguments, such as 4711 and 2024-01-25T09:00:00Z.
ID_PATTERN = "[0-9]+"
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z"


def parse_signed_integer(text: str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint."""
    return _cast_if_matching(text, f"[+-]?{ID_PATTERN}", "bigint")


def parse_id_argument(text: str) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    return _cast_if_matching(text, ID_PATTERN, "bigint")


def parse_time_argument(text: str) -> Column:
    """A real UTC time written exactly like ``2024-01-25T09:00:00Z`` as a timestamp."""
    return _cast_if_matching(text, TIME_PATTERN, "timestamp")


def _cast_if_matching(text: str, pattern: str, target_type: str) -> Column:
    return expr(
        rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {target_type}), NULL)"
    )
