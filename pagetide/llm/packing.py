"""Variable-capacity best-fit packing of documents into training sequences.

Only documents longer than the maximum sequence length are split, as in Ding et al., "Fewer
Truncations Improve Language Modeling" (2024). Multiple sequence lengths are allowed, each with its
own cost, as in Kang and Park, "Algorithms for the Variable Sized Bin Packing Problem" (2003).

Best fit is sequential, so documents are hash-partitioned into groups of bounded size that are
packed independently. Each group is a random sample of the corpus and packs nearly as efficiently
as the full corpus would. Only ids and lengths are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from pagetide.functions.aggregates import concat_ordered_lists
from pagetide.llm.texts import counts_to_offsets, counts_to_segment_ids
from pagetide.workspace import materialize, get_shuffle_partitions

_PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, "
    "sequence_id bigint, position bigint, sequence_length bigint"
)
# Duplicates of a row are batched into runs of this size so they can be spread across groups.
_COPIES_PER_RUN = 64


class Packing(NamedTuple):
    """Bin packing result: each item's bin and offset, and each bin's final capacity."""

    bins: list[int]
    positions: list[int]
    sizes: list[int]


def attention_costs(
    lengths: Iterable[int], model_width: int = 2048
) -> dict[int, float]:
    """Return the relative training compute for one sequence of each length, including padding.

    Attention adds length / (12 * width) to the cost of a token; see Kaplan et al., "Scaling
    Laws for Neural Language Models" (2020).
    """
    return {length: length * (1 + length / (12 * model_width)) for length in lengths}


def pack_documents(
    docs: DataFrame,
    length: Column | str,
    costs: Mapping[int, float],
    group_pieces: int = 8192,
) -> DataFrame:
    """Pack documents into sequences whose allowed lengths are the keys of ``costs``.

    Returns one row per piece: ``length`` tokens from offset ``start`` of document ``doc_id`` are
    placed at ``position`` in sequence ``sequence_id``, which has capacity ``sequence_length``.
    Sequence ids are unique but not consecutive. Each group has about ``group_pieces`` pieces.

    Rows with the same id (including null) and length are all packed, and numbered from 0 in
    ``copy``. A document with a null, zero or negative length yields one row with length 0 and no
    sequence. Ties are broken by id, so the result does not depend on how ``docs`` is partitioned.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Name at least one sequence length, and only positive ones.")
    max_length = max(costs)
    token_count = greatest(length, lit(0)).cast("bigint").alias("tokens")
    doc_counts = materialize(
        docs.groupBy(col("doc_id").cast("bigint"), token_count).count()
    )
    num_pieces = (
        doc_counts.selectExpr(f"sum(count * (tokens div {max_length} + 1))").first()[0]
        or 0
    )
    runs = doc_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_RUN})) AS first_copy"
    )
    assigned_runs = runs.selectExpr(
        f"pmod(xxhash64(doc_id, tokens, first_copy), {num_pieces // group_pieces + 1}) AS group",
        "doc_id",
        "tokens",
        "first_copy",
        f"least(count - first_copy, {_COPIES_PER_RUN}) AS copies",
    )
    # Repartition explicitly, or Spark would coalesce these narrow rows into too few tasks.
    groups = assigned_runs.repartition(
        get_shuffle_partitions(docs.sparkSession), "group"
    ).groupBy("group")
    return groups.applyInArrow(
        lambda group_runs: _pack_group(group_runs, costs), _PLACEMENT_SCHEMA
    )


def fill_sequences(
    placements: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id`` and padded ``ids`` for each sequence planned by ``pack_documents``.

    ``tokens`` has one row per ``doc_id`` with its array of token ``ids``.
    """
    pieces = placements.filter("length > 0").join(
        tokens.select("doc_id", "ids"), "doc_id"
    )
    concatenated_ids = concat_ordered_lists(
        "slice(ids, int(start) + 1, int(length))", ["position"]
    ).alias("ids")
    padding_sql = f"array_repeat({pad_id}, int(sequence_length) - size(ids))"
    sequences = pieces.groupBy("sequence_id", "sequence_length").agg(concatenated_ids)
    return sequences.selectExpr("sequence_id", f"concat(ids, {padding_sql}) AS ids")


def find_best_packing(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Return the cheapest best-fit packing of ``lengths``, which must be sorted descending.

    Small bins cost less per token, but large bins pack more tightly. Each size is therefore
    tried as the minimum for new bins, and the plans are compared after downsizing their bins.
    """
    plans = (
        _pack_best_fit(lengths, costs, min_bin_size) for min_bin_size in sorted(costs)
    )
    return min(plans, key=lambda plan: sum(costs[size] for size in plan.sizes))


def _pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float], min_bin_size: int
) -> Packing:
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))

    def find_cheapest_size(load: int) -> int:
        return next(size for size in sizes_by_cost if size >= load)

    bins, positions, bin_loads = [], [], []
    free_capacities: list[int] = []
    bins_by_free_capacity = defaultdict(list)
    for length in lengths:
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index < len(free_capacities):
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        else:
            free_capacity = find_cheapest_size(max(length, min_bin_size))
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if remaining := free_capacity - length:
            if not bins_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            bins_by_free_capacity[remaining].append(bin_id)
    return Packing(bins, positions, [find_cheapest_size(load) for load in bin_loads])


def _pack_group(runs: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pieces = _split_into_pieces(runs.sort_by("tokens"), max(costs)).sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "copy", "start")),
        ]
    )
    plan = find_best_packing(
        [length for length in pieces["length"].to_pylist() if length], costs
    )
    base_sequence_id = runs["group"][0].as_py() << 32
    placement_columns = {
        "sequence_id": [base_sequence_id + bin_id for bin_id in plan.bins],
        "position": plan.positions,
        "sequence_length": [plan.sizes[bin_id] for bin_id in plan.bins],
    }
    null_padding = [None] * (len(pieces) - len(plan.bins))
    for name, values in placement_columns.items():
        pieces = pieces.append_column(name, pa.array(values + null_padding, pa.int64()))
    return pieces


def _split_into_pieces(runs: pa.Table, max_length: int) -> pa.Table:
    """Split each document copy into pieces of at most ``max_length`` tokens, one per row."""
    token_counts = runs["tokens"].to_numpy()
    pieces_per_copy = np.maximum(1, -(-token_counts // max_length))
    pieces_per_run = pieces_per_copy * runs["copies"].to_numpy()
    run_ids = counts_to_segment_ids(pieces_per_run)
    copy_indices, piece_indices = np.divmod(
        np.arange(len(run_ids)) - counts_to_offsets(pieces_per_run)[run_ids],
        pieces_per_copy[run_ids],
    )
    return pa.table(
        {
            "doc_id": runs["doc_id"].take(run_ids),
            "copy": runs["first_copy"].to_numpy()[run_ids] + copy_indices,
            "start": piece_indices * max_length,
            "length": np.minimum(
                max_length, token_counts[run_ids] - piece_indices * max_length
            ),
        }
    )
