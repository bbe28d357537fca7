"""Reshard a corpus while minimizing the bytes moved between shards.

A shard is a list of Parquet files in a manifest. A minimum-cost flow determines how many bytes
each old shard transfers to each new one. A shard retains as many whole files as the flow allows.
Only the remaining files are rewritten: they are split into small blocks, which are assigned to
shards to match the flow. Existing files are never modified or deleted.

Rows are written to their new files by the task that reads them, so no shard has to pass through
a single task.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from pagetide.functions.aggregates import named_exprs
from pagetide.llm.flows import ShardTransfer, plan_transfers
from pagetide.llm.texts import unpack_row, unique_column_name
from pagetide.operators.joins import skew_aware_join
from pagetide.sources.folders import Folder
from pagetide.workspace import materialize

_ID_BYTES = 8


def document_size(text: Column | str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + _ID_BYTES


@dataclass(frozen=True)
class ShardedDataset:
    """Sharded documents. ``manifest`` lists each file's shard, row count, bytes and first slot."""

    manifest: DataFrame
    schema: StructType

    def sizes(self) -> dict[int, int]:
        """Return the total ``document_size`` of each non-empty shard."""
        return dict(self.manifest.groupBy("shard").sum("bytes").collect())

    def equal_capacities(self, num_shards: int) -> list[int]:
        """Split the total size into ``num_shards`` capacities that differ by at most one byte."""
        base_capacity, remainder = divmod(sum(self.sizes().values()), num_shards)
        return [base_capacity + (shard < remainder) for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Read the documents with their ``shard`` and ``slot`` (consecutive from 0 per shard)."""
        return unpack_row(_read_with_slots(self.manifest, self.schema), "shard", "slot")


def files_as_shards(spark: SparkSession, path: str) -> ShardedDataset:
    """Load an existing Parquet table with one shard per file; the largest file is shard 0."""
    docs = spark.read.parquet(path)
    shard = row_number().over(Window.orderBy(desc("bytes"), "file")) - 1
    return ShardedDataset(
        materialize(
            _with_slot_offsets(_build_manifest(docs).withColumn("shard", shard))
        ),
        docs.schema,
    )


def open_shards(spark: SparkSession, path: str) -> ShardedDataset:
    """Open the sharded dataset that ``reshard`` wrote to ``path``."""
    schema = StructType.fromJson(
        json.loads(Folder(spark, path).read_text("schema.json"))
    )
    return ShardedDataset(spark.read.parquet(f"{path}/manifest"), schema)


def reshard(
    shards: ShardedDataset,
    capacities: Sequence[int],
    path: str,
    zones: Mapping[int, str] | None = None,
    blocks_per_shard: int = 1024,
) -> tuple[ShardedDataset, list[ShardTransfer]]:
    """Reshard into shards 0, 1, ... of ``capacities`` bytes, in the new directory ``path``.

    Returns the new shards and the planned transfers; see ``plan_transfers`` for ``zones``. A
    block is about 1 / ``blocks_per_shard`` of an average new shard, and at least one document.
    A shard may exceed its capacity by less than one block per old shard it receives data from.

    Rows are identified by file and row index, so null and duplicate rows are preserved. An empty
    table produces empty shards. The output can be opened only after the job has finished.
    """
    spark = shards.manifest.sparkSession
    sizes = shards.sizes()
    transfers = plan_transfers(sizes, capacities, zones)
    retained, to_rewrite = _split_files(shards, transfers)
    retained_bytes = retained.sizes()
    remaining_transfers = [
        ShardTransfer(
            old, new, size - retained_bytes.get(old, 0) if old == new else size
        )
        for old, new, size in transfers
    ]

    block_bytes = max(1, sum(sizes.values()) // (len(capacities) * blocks_per_shard))
    num_blocks = expr(f"ceil(sum(bytes) OVER (PARTITION BY shard) / {block_bytes})")
    rows_with_slots = _read_with_slots(
        to_rewrite.manifest.withColumn("blocks", num_blocks), shards.schema
    )
    # Assign slots to blocks round-robin to keep blocks balanced regardless of sort order.
    rows = rows_with_slots.selectExpr("*", "slot % blocks AS block")
    assigned_rows = skew_aware_join(
        rows,
        _assign_blocks_to_shards(rows, remaining_transfers),
        ["shard", "block"],
        ["slot"],
    )

    partition_col = unique_column_name(shards.schema.names, "new_shard")
    assigned_rows.select("row.*", col("new_shard").alias(partition_col)).write.parquet(
        f"{path}/files", partitionBy=partition_col
    )
    reader = spark.read.schema(
        StructType([*shards.schema]).add(partition_col, "integer")
    )
    new_files = _build_manifest(
        reader.parquet(f"{path}/files"), col(partition_col).alias("shard")
    )
    _with_slot_offsets(retained.manifest.unionByName(new_files)).write.parquet(
        f"{path}/manifest"
    )
    Folder(spark, path).write_text("schema.json", shards.schema.json())
    return open_shards(spark, path), transfers


def _split_files(
    shards: ShardedDataset, transfers: Sequence[ShardTransfer]
) -> tuple[ShardedDataset, ShardedDataset]:
    """Split each shard into the leading files that fit in its retained bytes, and the rest."""
    retained_bytes = {old: size for old, new, size in transfers if old == new}
    columns = {
        "shard": pa.array([*retained_bytes], pa.int32()),
        "kept": pa.array(retained_bytes.values(), pa.int64()),
    }
    quotas = shards.manifest.sparkSession.createDataFrame(pa.table(columns))
    is_retained_sql = "sum(bytes) OVER (PARTITION BY shard ORDER BY first_slot) <= nvl(kept, 0) AS stays"
    files = materialize(
        shards.manifest.join(quotas, "shard", "left").selectExpr("*", is_retained_sql)
    )
    manifests = (
        files.filter(condition).drop("kept", "stays")
        for condition in ("stays", "NOT stays")
    )
    return tuple(ShardedDataset(manifest, shards.schema) for manifest in manifests)


def _build_manifest(docs: DataFrame, *per_file_cols: Column) -> DataFrame:
    """Build one manifest row per input file of ``docs``, leaving ``first_slot`` null."""
    file_path = docs.metadataColumn("_metadata")["file_path"].alias("file")
    doc_sizes = docs.select(file_path, *per_file_cols, document_size().alias("size"))
    return doc_sizes.groupBy(*doc_sizes.columns[:-1]).agg(
        *named_exprs(row_count="count(*)", bytes="sum(size)", first_slot="bigint(NULL)")
    )


def _with_slot_offsets(manifest: DataFrame) -> DataFrame:
    """Compute each file's ``first_slot`` within its shard, preserving existing offsets."""
    window_spec = "PARTITION BY shard ORDER BY first_slot NULLS LAST, file"
    return manifest.withColumn(
        "first_slot", expr(f"sum(row_count) OVER ({window_spec}) - row_count")
    )


def _read_with_slots(manifest: DataFrame, schema: StructType) -> DataFrame:
    """Read each document as a ``row`` struct, with its ``slot`` and its file's manifest entry."""
    # Spark reports URL-encoded paths but reads paths as globs, so decode and then escape them.
    paths = (unquote(file) for (file,) in manifest.select("file").collect())
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    docs = manifest.sparkSession.read.schema(schema).parquet(*sorted(escaped_paths))
    metadata = docs.metadataColumn("_metadata")
    rows = docs.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
    )
    joined = skew_aware_join(rows, manifest, ["file"], ["row_index"])
    return joined.withColumn("slot", expr("first_slot + row_index"))


def _assign_blocks_to_shards(
    rows: DataFrame, transfers: Sequence[ShardTransfer]
) -> DataFrame:
    """Assign blocks, largest first, to the ``new_shard`` with the most bytes left to receive."""
    quotas_by_shard = defaultdict(list)
    for transfer in transfers:
        quotas_by_shard[transfer.old].append((-transfer.size, transfer.new))

    def assign_blocks(blocks: pa.Table) -> pa.Table:
        sorted_blocks = blocks.sort_by(
            [("bytes", "descending"), ("block", "ascending")]
        )
        quota_heap = sorted(quotas_by_shard[blocks["shard"][0].as_py()])
        new_shards = []
        for size in sorted_blocks["bytes"].to_pylist():
            negated_quota, new_shard = quota_heap[0]
            heapq.heapreplace(quota_heap, (negated_quota + size, new_shard))
            new_shards.append(new_shard)
        assigned_blocks = sorted_blocks.append_column(
            "new_shard", pa.array(new_shards, pa.int32())
        )
        return assigned_blocks.drop_columns("bytes")

    block_sizes = rows.groupBy("shard", "block").agg(
        F.sum(document_size("row.text")).alias("bytes")
    )
    assignments = block_sizes.groupBy("shard").applyInArrow(
        assign_blocks, "shard int, block bigint, new_shard int"
    )
    return materialize(assignments)
