"""Prefilter topic records by event time before parsing their JSON.

Searching the raw text is much cheaper than parsing it. The approach follows Palkar et al.,
"Filter Before You Parse: Faster Analytics on Raw Data with Sparser" (2018).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagetide.events.codec import PAYLOAD_TEXT
from pagetide.functions.clock import as_utc

_DIGITS = "0123456789"
_UTC_TIMESTAMP_PATTERN = r'\d{4}-\d\d-\d\dT[\d:.]+Z"'
# Unicode escapes for the letters d and t, which could be used to spell the dt key.
_ESCAPED_KEY_PATTERN = r"\\u00[67]4"


def prefilter_by_time_range(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep records that may fall between ``start`` and ``end``; apply an exact filter afterwards.

    A record is dropped only if every ``dt`` key holds a plain UTC timestamp in an hour outside
    the range. Other formats, such as those with offsets or escapes, are left to the parser.
    """
    out_of_range = f"{_hours_beyond_pattern(start, _DIGITS[::-1])}|{_hours_beyond_pattern(end, _DIGITS)}"
    maybe_in_range = rf'"dt"\s*:\s*"(?!(?={out_of_range}){_UTC_TIMESTAMP_PATTERN})'
    text = expr(PAYLOAD_TEXT)
    return records.filter(text.rlike(maybe_in_range) | text.rlike(_ESCAPED_KEY_PATTERN))


def _hours_beyond_pattern(bound: datetime, digit_order: str) -> str:
    """Build a regex for hours that sort after the hour of ``bound`` under ``digit_order``.

    The comparison is lexicographic: a match shares a prefix with the bound, then has a later digit.
    """
    pattern = "(?!)"
    for character in reversed(as_utc(bound).isoformat()[: len("2024-01-30T20")]):
        later_digits = digit_order.partition(character)[2]
        pattern = (
            f"(?:[{later_digits}]|{character}{pattern})"
            if later_digits
            else character + pattern
        )
    return pattern
