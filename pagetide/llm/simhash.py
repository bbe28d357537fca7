"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most d bits match on at least one of any d + 1 disjoint bit blocks.
Fingerprints are therefore bucketed by block, and Hamming distances are checked only within each
bucket. See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and
Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).

Oversized buckets are split recursively in the same way, on the bits that still vary among their
members. This handles both large corpora and large near-duplicate groups without missing any
matches. Finding the groups scans the texts once and never shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct
from xxhash import xxh64_intdigest

from pagetide.functions.aggregates import named_exprs
from pagetide.llm.texts import as_bytes, map_texts
from pagetide.operators.components import connected_components
from pagetide.operators.joins import skew_aware_join, materialize_for_size_stats
from pagetide.workspace import materialize, materialize_with_cleanup

_SEED = 42
_BUCKETS_PER_BATCH = 256
# Use plain non-null columns so that a window and a join on these keys share one shuffle.
_DEDUP_ORDER_EXPRS = {
    "no_id": "isnull(doc_id)",
    "id": "nvl(doc_id, 0)",
    "text_hash": "xxhash64(text)",
}


def simhash_fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a bigint.

    A-Z are lowercased, and shingles are weighted by frequency. A bit is set if it is set in more
    than half of their XXH64 hashes. A text with fewer than ``shingle_words`` words is a single
    shingle. Null texts and texts without words have a fingerprint of zero.
    """
    return map_texts(
        partial(_compute_fingerprints, width=shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Texts without words form one
    group. Duplicate rows are preserved. Rows with a null id are matched like any other; a group
    of only such rows has a null ``component_id``. ``bucket_size`` affects performance only.
    """
    fingerprints = docs.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("print")
    )
    grouped = materialize_with_cleanup(
        lambda: _with_groups(fingerprints, max_distance, bucket_size)
    )
    component_ids = materialize_for_size_stats(
        grouped.groupBy("group").agg(*named_exprs(component_id="min(doc_id)"))
    )
    return skew_aware_join(grouped, component_ids, ["group"], ["serial"]).selectExpr(
        "doc_id", "print AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text, and arbitrarily among rows with the same id and text.
    """
    key_exprs = named_exprs(**_DEDUP_ORDER_EXPRS)
    fingerprints = docs.select(
        *key_exprs, simhash_fingerprint("text", shingle_words).alias("print")
    )
    grouped = materialize_with_cleanup(
        lambda: _with_groups(fingerprints, max_distance, bucket_size)
    )
    retained_keys = grouped.groupBy("group").agg(
        F.min(struct(*_DEDUP_ORDER_EXPRS)).alias("first")
    )
    # The row limit is also applied before the shuffle, so heavily duplicated rows cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy(*_DEDUP_ORDER_EXPRS).orderBy("id")
    )
    ranked = docs.select(*key_exprs, struct("*").alias("row")).withColumn(
        "copy", row_number
    )
    return (
        ranked.filter("copy = 1")
        .join(retained_keys.select("first.*"), [*_DEDUP_ORDER_EXPRS])
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, bucket_size: int = 1024
) -> DataFrame:
    """Build edges ``(a, b)`` whose connected components are the near-duplicate ``print`` groups.

    Each bucket emits a spanning forest of its matching pairs, so it has fewer edges than rows.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("bucket_size must be at least 2 ** max_distance.")
    members = reduce(
        DataFrame.unionByName,
        _split_into_buckets(fingerprints, max_distance, bucket_size),
    )
    buckets = members.groupBy("bucket").agg(*named_exprs(prints="collect_list(print)"))
    verify = partial(_verify_candidate_edges, max_distance=max_distance)
    return (
        buckets.filter("size(prints) > 1")
        .mapInArrow(verify, "a bigint, b bigint")
        .distinct()
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    bits = np.empty((len(texts), 64), bool)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(width, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
        )
        bits[row] = bit_counts > len(hashes) // 2
    return np.packbits(bits).view(np.int64)


def _with_groups(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add ``group``, the representative fingerprint of each row's connected component.

    Also add a unique ``serial`` so that even identical rows can be distributed across tasks.
    """
    materialized = materialize(
        fingerprints.withColumn("serial", monotonically_increasing_id())
    )
    components = connected_components(
        build_fingerprint_edges(materialized, max_distance, bucket_size)
    )
    joined = skew_aware_join(
        materialized, components.toDF("print", "component"), ["print"], ["serial"]
    )
    return joined.selectExpr(
        *materialized.columns, "coalesce(component, print) AS group"
    )


def _split_into_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield, for each split level, the ``(print, bucket)`` rows that need no further splitting."""
    block_masks_sql = _split_mask_sql("varying", max_distance + 1)
    pending = materialize(fingerprints.select("print").distinct()).selectExpr(
        "print",
        "0L AS bucket",
        f"{_initial_block_masks_sql(max_distance + 1)} AS blocks",
    )
    while True:
        members = pending.selectExpr(
            "print", "bucket", "explode(blocks) AS block"
        ).selectExpr("print", "xxhash64(bucket, block, print & block) AS bucket")
        oversized_buckets = materialize(
            members.groupBy("bucket")
            .agg(
                *named_exprs(size="count(*)", varying="bit_or(print) ^ bit_and(print)")
            )
            .filter(f"size > {bucket_size}")
            .selectExpr("bucket", f"{block_masks_sql} AS blocks")
        )
        if oversized_buckets.isEmpty():
            yield members
            return
        joined = materialize(
            skew_aware_join(members, oversized_buckets, ["bucket"], ["print"])
        )
        yield joined.filter("blocks IS NULL").drop("blocks")
        pending = joined.filter("blocks IS NOT NULL")


def _initial_block_masks_sql(num_blocks: int) -> str:
    """Build SQL for ``num_blocks`` disjoint masks that cover all 64 bits."""
    masks = (
        " | ".join(f"shiftleft(1L, {i})" for i in range(k, 64, num_blocks))
        for k in range(num_blocks)
    )
    return f"array({', '.join(masks)})"


def _split_mask_sql(mask: str, num_blocks: int) -> str:
    """Build SQL that splits the set bits of ``mask`` round-robin into ``num_blocks`` masks."""
    set_bits = f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"
    block_bits = f"filter({set_bits}, (bit, turn) -> turn % {num_blocks} = k)"
    block_mask = (
        f"aggregate({block_bits}, 0L, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return f"transform(sequence(0, {num_blocks - 1}), k -> {block_mask})"


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_BATCH):
            buckets = batch["prints"].slice(start, _BUCKETS_PER_BATCH)
            fingerprints = buckets.flatten().to_numpy()
            roots = _find_component_roots(
                fingerprints.view(np.uint64),
                buckets.value_lengths().to_numpy(),
                max_distance,
            )
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[roots][is_non_root], "b": fingerprints[is_non_root]}
            )


def _find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, given concatenated buckets."""
    roots = left = np.arange(len(fingerprints))
    remaining_in_bucket = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - left - 1
    for step in range(1, bucket_sizes.max()):
        left = left[remaining_in_bucket[left] >= step]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + step])
            <= max_distance
        ]
        roots = _union_pairs(roots, matches, matches + step)
    return roots


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach higher roots to lower ones, then compress paths."""
    while not np.array_equal(a := roots[left], b := roots[right]):
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
    return roots
