"""Stream-stream join of new articles with their talk pages created within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.clock import DAY, to_micros, period_number
from pagetide.sources.table import TableSpec
from pagetide.streaming.runner import StreamRunner

TALK_PAGE_PAIRS = TableSpec(
    "talk_page_pairs",
    {
        "article_record_id": "bigint",
        "talk_record_id": "bigint",
        "domain": "string",
        "page_title": "string",
        "article_time": "timestamp",
        "talk_time": "timestamp",
    },
    ("article_record_id", "talk_record_id"),
)

ARTICLE_NAMESPACE = 0
TALK_NAMESPACE = 1

# Talk page titles have the form "Prefix:Article".
_SUBJECT_TITLE_SQL = "IF(contains(page_title, ':'), substr(page_title, instr(page_title, ':') + 1), NULL)"
_ARTICLE_DAYS = "explode(array(day - 1, day))"


def start_talk_page_pairs(
    events: DataFrame, location: str, runner: StreamRunner, salts: int = 4
) -> StreamingQuery:
    """Maintain ``TALK_PAGE_PAIRS`` from a stream of archived events.

    The pages of a pair may arrive in either order and with any delay. The state store keys both
    sides by title and day, so a new page is compared only with rows that share its join key, and
    existing rows are never compared with each other again.

    To reduce skew, each title and day is salted over a ``salts`` by ``salts`` grid. Articles are
    replicated across one row and talk pages across one column, so each pair joins exactly once.
    More salts split a hot key further but increase state size. Keep ``salts`` fixed across restarts.
    """
    columns = ("record_id", "event_time", "domain", "page_title")
    pages = filter_not_null(
        flatten_events(events, *columns, "page_namespace"), *columns
    ).withColumn("day", period_number("event_time", DAY))

    def build_salted_side(
        side: str, other_side: str, namespace: int, title_sql: str, day_sql: str
    ) -> DataFrame:
        return (
            pages.filter(f"page_namespace = {namespace}")
            .selectExpr(
                "domain",
                f"{title_sql} AS page_title",
                f"{day_sql} AS day",
                f"record_id AS {side}_record_id",
                f"event_time AS {side}_time",
                f"pmod(hash(record_id), {salts}) AS {side}_salt",
            )
            .selectExpr("*", f"explode(sequence(0, {salts - 1})) AS {other_side}_salt")
        )

    articles = build_salted_side(
        "article", "talk", ARTICLE_NAMESPACE, "page_title", "day"
    )
    talk_pages = build_salted_side(
        "talk", "article", TALK_NAMESPACE, _SUBJECT_TITLE_SQL, _ARTICLE_DAYS
    )
    join_keys = ["domain", "page_title", "day", "article_salt", "talk_salt"]
    pairs = articles.join(talk_pages, join_keys).filter(
        f"unix_micros(talk_time) - unix_micros(article_time) BETWEEN 0 AND {to_micros(DAY)}"
    )
    table = TALK_PAGE_PAIRS.create(events.sparkSession, location)
    # The table's key deduplicates pairs produced by duplicate rows and replayed batches.
    return runner.each_batch(
        table.spec.name, pairs, lambda batch_df, _: table.append(batch_df)
    )
