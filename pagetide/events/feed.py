"""Parse captured server-sent event (SSE) lines into messages and resume positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, expr, last

from pagetide.functions.aggregates import latest_non_null, named_exprs
from pagetide.functions.clock import epoch_ms_to_string, floor_divide
from pagetide.functions.json_text import is_json, variant_as, with_parsed_json
from pagetide.operators.joins import materialize_for_size_stats

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_FIELD_NAMES = ("data", "event", "id")
_LAST_MS_OF_YEAR_9999 = 253_402_300_799_999


def parse_sse_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose first token is exactly ``data:`` and extract the rest as ``message``.

    This matches how the relay reads the feed: line by line, collapsing each run of whitespace
    to one space, even inside JSON strings. Use ``assemble_messages`` for lossless parsing.
    """
    normalized = f"trim(regexp_replace(line_text, r'{_WHITESPACE_PATTERN}+', ' '))"
    return lines.filter(
        rf"line_text RLIKE r'\A{_WHITESPACE_PATTERN}*data:({_WHITESPACE_PATTERN}|\z)'"
    ).selectExpr(
        "* EXCEPT (line_text)", f"substr({normalized}, length('data: ') + 1) AS message"
    )


def flag_valid_json(messages: DataFrame) -> DataFrame:
    """Add an ``is_json`` flag that is true if ``message`` is one complete JSON value of any type."""
    message = col("message")
    # Fast path: nearly all messages are objects, which need only one parse to validate.
    parsed = with_parsed_json(messages, "as_object", message, "struct<>")
    is_valid = expr("as_object IS NOT NULL") | is_json(message)
    return parsed.select(*messages.columns, is_valid.alias("is_json"))


def assemble_messages(lines: DataFrame, chunk_lines: int = 1 << 14) -> DataFrame:
    """Assemble messages by concatenating each connection's data lines between empty lines.

    Each message includes its event type and the connection's most recent event id. Lines
    after a connection's last empty line belong to an incomplete message and are dropped.

    A connection can last for weeks, so it is partitioned into chunks of ``chunk_lines`` line ids.
    Lines after a chunk's last empty line are reassigned to the chunk where their message ends.
    """
    fields = _parse_field_lines(lines).withColumn(
        "chunk", floor_divide("line_id", chunk_lines)
    )
    rechunked = (
        fields.join(
            materialize_for_size_stats(_get_chunk_boundaries(fields)),
            ["connection_id", "chunk"],
        )
        .selectExpr(
            "* EXCEPT (chunk, earlier_id)",
            "IF(line_id <= last_end, chunk, next_chunk) AS chunk",
            "IF(ends_message, earlier_id, NULL) AS earlier_id",
        )
        .filter("chunk IS NOT NULL")
    )
    chunk_window = Window.partitionBy("connection_id", "chunk").orderBy("line_id")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rechunked.select(
        "*",
        count_if("ends_message").over(preceding_window).alias("block"),
        last("id", ignorenulls=True).over(preceding_window).alias("id_in_chunk"),
    )
    return (
        blocks.groupBy("connection_id", "chunk", "block")
        .agg(
            latest_non_null("event", ["line_id"]).alias("event"),
            *named_exprs(
                parts="sort_array(collect_list(IF(data IS NULL, NULL, struct(line_id, data))))",
                last_event_id="max(IF(ends_message, coalesce(id_in_chunk, earlier_id), NULL))",
            ),
        )
        .filter("size(parts) > 0")
        .selectExpr(
            "parts[0].line_id AS line_id",
            "connection_id",
            "coalesce(nullif(event, ''), 'message') AS event_type",
            "last_event_id",
            "array_join(parts.data, chr(10)) AS message",
        )
    )


def get_resume_positions(lines: DataFrame) -> DataFrame:
    """Return the timestamp on the last ``id:`` line for each connection and upstream partition.

    An id line holds a JSON array of positions. Offset-only positions have no timestamp and are
    ignored, as are truncated lines.
    """
    id_lines = lines.filter("startswith(line_text, 'id:')")
    parsed = with_parsed_json(
        id_lines, "listed", expr("substr(line_text, 4)"), "array<variant>"
    )
    field_sql = "try_variant_get(entry, '$.{}')".format
    positions = (
        parsed.selectExpr("connection_id", "line_id", "explode(listed) AS entry")
        .select(
            "connection_id",
            "line_id",
            variant_as(field_sql("topic"), "STRING").alias("upstream_topic"),
            variant_as(field_sql("partition"), "BIGINT")
            .try_cast("int")
            .alias("upstream_partition"),
            variant_as(field_sql("timestamp"), "BIGINT").alias("epoch_ms"),
        )
        .filter(f"epoch_ms BETWEEN 0 AND {_LAST_MS_OF_YEAR_9999}")
        .dropna(subset=["upstream_topic", "upstream_partition"])
    )
    return (
        positions.groupBy("connection_id", "upstream_topic", "upstream_partition")
        .agg(
            *named_exprs(positions="count(*)"),
            latest_non_null("epoch_ms", ["line_id"]).alias("resume_ms"),
        )
        .withColumn("resume_time", epoch_ms_to_string("resume_ms"))
    )


def _parse_field_lines(lines: DataFrame) -> DataFrame:
    """Parse ``data``, ``event`` and ``id`` lines into separate columns, keeping empty lines."""

    def field_value_sql(name: str) -> str:
        start = f"length('{name}:') + IF(startswith(line_text, '{name}: '), 2, 1)"
        return f"IF(field = '{name}', substr(line_text, {start}), NULL) AS {name}"

    return (
        lines.selectExpr("*", "substring_index(line_text, ':', 1) AS field")
        .filter(f"line_text = '' OR field IN {_FIELD_NAMES}")
        .selectExpr(
            "connection_id",
            "line_id",
            "line_text = '' AS ends_message",
            *map(field_value_sql, _FIELD_NAMES),
        )
    )


def _get_chunk_boundaries(fields: DataFrame) -> DataFrame:
    """Return each chunk's last empty line, the next chunk with one, and the last preceding id."""
    chunks = fields.groupBy("connection_id", "chunk").agg(
        *named_exprs(last_end="max(IF(ends_message, line_id, NULL))"),
        latest_non_null("id", ["line_id"]).alias("last_id"),
    )
    preceding_window = Window.partitionBy("connection_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_delimited_chunk = expr("min(IF(last_end IS NULL, NULL, chunk))")
    return chunks.select(
        "connection_id",
        "chunk",
        "last_end",
        first_delimited_chunk.over(preceding_window.orderBy(desc("chunk"))).alias(
            "next_chunk"
        ),
        last("last_id", ignorenulls=True)
        .over(preceding_window.orderBy("chunk"))
        .alias("earlier_id"),
    )
