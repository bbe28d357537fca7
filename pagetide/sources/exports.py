"""Export of query results as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetide.functions.json_text import JSON_WRITE_OPTIONS, json_object
from pagetide.sources.commits import SNAPSHOT, CommitLog


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row into a ``json`` column, preserving nulls and non-ASCII text."""
    return df.select(json_object("*").alias("json"))


class JsonExport:
    """A JSON Lines dataset that is atomically replaced by each new export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = CommitLog(spark, path)

    def replace(self, df: DataFrame) -> None:
        """Write one JSON object per row, preserving nulls and non-ASCII text."""
        self.commits.add(df.write.options(**JSON_WRITE_OPTIONS).json, SNAPSHOT)

    def current_folder(self) -> str:
        """Return the data path of the latest committed export."""
        live_commits = self.commits.live()
        if not live_commits:
            raise FileNotFoundError(
                f"Nothing has been exported to {self.commits.path}."
            )
        return self.commits.folder(live_commits[0])

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the exported rows with the given schema."""
        return self.spark.read.schema(schema).json(
            self.current_folder(), mode="FAILFAST"
        )

    def lines(self) -> DataFrame:
        """Read the export as raw text, one line per row in the ``value`` column."""
        return self.spark.read.text(self.current_folder())


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Replace the export at ``path`` with ``df`` and return the rows read back from its files."""
    export = JsonExport(df.sparkSession, path)
    export.replace(df)
    return export.read(df.schema)
