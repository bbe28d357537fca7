"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.sources.table import Table
from pagetide.workspace import cached

# Late records are always counted, so state is never evicted and must be kept off the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that checkpoint under ``progress`` and resume from there.

    If the trigger interval ``every`` is set, such as ``"1 minute"``, a query runs until stopped.
    Otherwise it processes all available data and terminates.
    """

    progress: str
    every: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with its own checkpoint location."""
        checkpoint_path = f"{self.progress}/{name}"
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            queryName=f"{name} at {self.progress}", checkpointLocation=checkpoint_path
        )

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, str], None],
        reused: bool = False,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write`` with each micro-batch and a unique label that is stable across replays.

        With ``reused``, empty batches are skipped and each batch is cached, so it is read and
        parsed only once and its actual size is available for join planning. When ``mode`` is
        ``update``, a batch contains only the aggregate groups that changed.
        """
        query_id: Future[str] = Future()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if reused else nullcontext():
                if not reused or batch_df.count():
                    write(batch_df, f"{query_id.result()}-{batch_id}")

        spark = df.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        with _temporary_conf(spark, settings):
            query = self.start(
                name, df.writeStream.outputMode(mode).foreachBatch(write_batch)
            )
        query_id.set_result(query.id)
        return query

    def keep_current(
        self,
        table: Table,
        aggregated_df: DataFrame,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Upsert the groups of a streaming aggregation that change in each batch.

        The state store holds the running totals. A replayed batch starts from the same state
        and writes the same totals, so no record is double-counted.
        """
        return self.each_batch(
            table.spec.name,
            aggregated_df,
            lambda batch_df, _: table.upsert(finish(batch_df)),
            mode="update",
        )

    def keep_adding(
        self,
        table: Table,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply ``transform`` to each batch and append the result exactly once."""
        return self.each_batch(
            table.spec.name,
            df,
            lambda batch_df, batch_label: table.append(
                transform(batch_df), batch_label
            ),
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` so that a query started in the block inherits them."""
    with _SETTINGS_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
