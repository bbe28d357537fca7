"""Capture Spark plans and task metrics for a block of test code using a temporary event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Executed physical plans and per-task shuffle writes (rows, bytes), grouped by stage.

    ``rows_read`` is the total number of rows read from files and caches across all tasks.
    ``most_rows_fetched`` is the maximum number of shuffle rows read by a single task.
    """

    plans: list[str] = field(default_factory=list)
    stages: dict[int, list[tuple[int, int]]] = field(
        default_factory=lambda: defaultdict(list)
    )
    rows_read: int = 0
    most_rows_fetched: int = 0

    @property
    def shuffled_rows(self) -> int:
        """Total number of shuffle rows written across all tasks."""
        return sum(
            row_count for tasks in self.stages.values() for row_count, _ in tasks
        )


@contextmanager
def watched(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for a ``with`` block. The result is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    log_conf = jvm_context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm_context.applicationAttemptId(),
            spark._jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf.set("spark.eventLog.rolling.enabled", "false"),
            jvm_context.hadoopConfiguration(),
        )
        listener.start()
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            jvm_context.listenerBus().waitUntilEmpty()
            jvm_context.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, (Path(log_dir) / "events").read_bytes().splitlines()
        ):
            if "physicalPlanDescription" in event:
                metrics.plans.append(event["physicalPlanDescription"])
            if input_metrics := event.get("Task Metrics", {}).get("Input Metrics"):
                metrics.rows_read += input_metrics["Records Read"]
            if shuffle_read := event.get("Task Metrics", {}).get(
                "Shuffle Read Metrics"
            ):
                metrics.most_rows_fetched = max(
                    metrics.most_rows_fetched, shuffle_read["Total Records Read"]
                )
            if shuffle_write := event.get("Task Metrics", {}).get(
                "Shuffle Write Metrics"
            ):
                rows_and_bytes = (
                    shuffle_write["Shuffle Records Written"],
                    shuffle_write["Shuffle Bytes Written"],
                )
                metrics.stages[event["Stage ID"]].append(rows_and_bytes)
