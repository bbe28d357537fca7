"""The read service as a streaming job that writes JSON responses to lookup requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.operators.joins import fits_broadcast
from pagetide.serving.lookups import (
    LookupResponses,
    answer_as_json,
    parse_lookup_requests,
)
from pagetide.sources.table import TableSpec
from pagetide.streaming.runner import StreamRunner
from pagetide.workspace import materialize, scratch_scope, get_shuffle_partitions

RESPONSES = TableSpec(
    "responses", {"request_id": "bigint", "status": "int", "body": "string"}
)


class ResponseCache:
    """A cache of all lookup responses, built once per version of the serving tables.

    Responses are persisted on the executors, partitioned and sorted by key, so joins shuffle only
    the request keys. Lost partitions are recomputed. ``pages`` and ``users`` are called for
    every batch to pick up table changes. Close the cache after the stream terminates.
    """

    def __init__(self, pages: Callable[[], DataFrame], users: Callable[[], DataFrame]):
        self._tables = pages, users
        self._version: list[set[str]] | None = None
        self._answers: tuple[DataFrame, ...] = ()

    def answers_to(self, requests: DataFrame) -> LookupResponses:
        """Return up-to-date responses covering at least the keys in ``requests``."""
        tables = [read_table() for read_table in self._tables]
        version = [set(table.inputFiles()) for table in tables]
        if version != self._version:
            self.close()
            self._version, self._answers = version, tuple(
                map(_partition_and_cache_by_key, LookupResponses.of(*tables))
            )

        def prune_responses(endpoint: str, answers: DataFrame) -> DataFrame:
            if fits_broadcast(answers):
                return answers
            request_keys = (
                parse_lookup_requests(requests, endpoint).select("key").distinct()
            )
            return materialize(answers.join(request_keys, "key", "left_semi"))

        return LookupResponses(
            *map(prune_responses, LookupResponses._fields, self._answers)
        )

    def close(self) -> None:
        """Unpersist the cached responses."""
        for responses in self._answers:
            responses.unpersist()
        self._version, self._answers = None, ()


def start_response_stream(
    requests: DataFrame, answers: ResponseCache, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Write each request's response to ``RESPONSES`` exactly once, even across restarts."""
    table = RESPONSES.create(requests.sparkSession, location)

    def write_responses(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_scope():
            table.append(
                answer_as_json(batch_df, answers.answers_to(batch_df)), batch_label
            )

    return runner.each_batch(RESPONSES.name, requests, write_responses, reused=True)


def _partition_and_cache_by_key(answers: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(answers.sparkSession)
    return (
        answers.repartition(num_partitions, "key").sortWithinPartitions("key").persist()
    )
