"""Validation of topic records against the requirements of the serving tables and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pagetide.events.codec import decode_events
from pagetide.functions.json_text import variant_as
from pagetide.functions.parsing import parse_signed_integer
from pagetide.operators.joins import fits_broadcast
from pagetide.schemas import TOPIC_RECORDS, Schema
from pagetide.sources.table import Table, TableSpec

ACCEPTED = TableSpec("accepted_records", TOPIC_RECORDS)
QUARANTINE = TableSpec(
    "quarantined_records", {**TOPIC_RECORDS, "reasons": "array<string>"}
)

# Parsing a field as a variant distinguishes a missing value from one of the wrong type.
_CHECKED_FIELDS: Schema = {
    "page_id": "string",
    "meta": {"domain": "string", "dt": "timestamp"},
    "page_namespace": "variant",
    "performer": {"user_id": "variant"},
}
_IS_PRESENT = "{0} IS NOT NULL AND NOT is_variant_null({0})".format
_VALIDATION_RULES = {
    "bad_page_id": "page_number IS NULL",
    "no_domain": "meta.domain IS NULL",
    "bad_time": "meta.dt IS NULL",
    "bad_namespace": f"{_IS_PRESENT('page_namespace')} AND try_cast(namespace AS int) IS NULL",
    "bad_user_id": f"{_IS_PRESENT('performer.user_id')} AND user_id IS NULL",
}
_POSITION_COLUMNS = ["record_partition", "record_offset"]


def with_rejection_reasons(records: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing validation failures to a batch or streaming DataFrame.

    Anonymous creators, undeclared fields, and late or duplicate events are considered valid.
    """
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return (
        decode_events(records, _CHECKED_FIELDS)
        .withColumns(
            {
                "page_number": parse_signed_integer("page_id"),
                "namespace": variant_as("page_namespace", "BIGINT"),
                "user_id": variant_as("performer.user_id", "BIGINT"),
            }
        )
        .selectExpr(
            *records.columns,
            f"IF(intact, array_compact(array({reasons_sql})), array('broken_payload')) AS reasons",
        )
    )


def quarantine_records(records: DataFrame, location: str) -> tuple[Table, Table]:
    """Split ``records`` into the ``ACCEPTED`` and ``QUARANTINE`` tables, overwriting both.

    Raw bytes are preserved. ``records`` are read twice and must not change between reads, so use
    a folder topic or Kafka with ``endingOffsets``. They are parsed twice only if there are too
    many failures to broadcast.
    """
    accepted_table, quarantine_table = (
        spec.create(records.sparkSession, location) for spec in (ACCEPTED, QUARANTINE)
    )
    records_with_reasons = with_rejection_reasons(records)
    quarantine_table.replace(records_with_reasons.filter("size(reasons) > 0"))
    rejected_offsets = quarantine_table.read().select(*_POSITION_COLUMNS)
    if fits_broadcast(rejected_offsets):
        accepted_table.replace(
            records.join(broadcast(rejected_offsets), _POSITION_COLUMNS, "left_anti")
        )
    else:
        accepted_table.replace(records_with_reasons.filter("size(reasons) = 0"))
    return accepted_table, quarantine_table
