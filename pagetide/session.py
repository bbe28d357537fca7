"""SparkSession builder and default configuration for pagetide jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These only affect performance and display. Job results are the same without them.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, so time filters cannot use data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` and ``spark-submit`` override ``DEFAULT_SPARK_CONF``."""
    builder = (
        SparkSession.builder.appName("pagetide")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    active_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not active_conf.contains(key):
            spark.conf.set(key, value)
    return spark
