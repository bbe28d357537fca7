"""Tests for min-cost flow against brute-force search, and for lossless resharding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest

from pagetide.llm.flows import FlowNetwork, plan_transfers
from pagetide.llm.queries import resharded_documents
from pagetide.llm.resharding import files_as_shards, open_shards, reshard
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import assert_columns_preserved, make_documents, generate_text

ENTRY_COLUMNS = ("shard", "file", "row_count", "bytes", "first_slot")


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_flow_is_rerouted_when_cheaper():
    network = FlowNetwork()
    costs = {("s", "a"): 0, ("s", "b"): 0, ("x", "t"): 0, ("y", "t"): 0}
    costs |= {("a", "x"): 1, ("a", "y"): 2, ("b", "x"): 2, ("b", "y"): 9}
    arcs = {
        endpoints: network.add(*endpoints, 1, cost) for endpoints, cost in costs.items()
    }
    network.send("s", "t")
    assert sum(arcs[endpoints].flow * cost for endpoints, cost in costs.items()) == 4


@pytest.mark.parametrize("seed", range(25))
def test_transfer_plan_has_minimum_cost(seed):
    rng = Random(seed)
    source_shards = rng.choices(range(4), k=6)
    capacities = [rng.randint(0, 3), rng.randint(2, 3), rng.randint(4, 5)]
    zones = {shard: rng.choice("ab") for shard in range(4)}

    def transfer_cost(src: int, dst: int) -> int:
        return 0 if src == dst else 1 if zones[src] == zones[dst] else 4

    plans = product(range(3), repeat=len(source_shards))
    feasible = (
        plan
        for plan in plans
        if all(plan.count(i) <= n for i, n in enumerate(capacities))
    )
    transfers = plan_transfers(Counter(source_shards), capacities, zones)
    assert sum(transfer_cost(src, dst) * size for src, dst, size in transfers) == min(
        sum(map(transfer_cost, source_shards, plan)) for plan in feasible
    )
    assert sorted(source_shards) == [
        src for src, _, size in transfers for _ in range(size)
    ]
    assert all(
        sum(t.size for t in transfers if t.new == i) <= n
        for i, n in enumerate(capacities)
    )


def test_transfers_only_surplus_across_thousands_of_shards():
    sizes = {shard: Random(shard).randrange(10**12) for shard in range(5000)}
    capacity = sum(sizes.values()) // 6000 + 1
    moved_bytes = sum(
        t.size for t in plan_transfers(sizes, [capacity] * 6000) if t.old != t.new
    )
    assert moved_bytes == sum(max(0, size - capacity) for size in sizes.values())
    with pytest.raises(ValueError, match="too small"):
        plan_transfers(sizes, [capacity])


def test_sample_corpus_shards_are_balanced(spark, sample_dir, sample_docs):
    rows = collect_dicts(resharded_documents(spark, sample_dir))
    shard_sizes = Counter()
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_docs)
    for row in rows:
        text = sample_docs[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in rows])


def test_rewrites_only_files_of_oversized_shards(spark, tmp_path, as_if_large):
    docs = make_documents(spark, (generate_text(i, 20) for i in range(900)))
    table_path = str(tmp_path / "old files")
    for predicate in ("doc_id < 600", "doc_id BETWEEN 600 AND 799", "doc_id >= 800"):
        docs.filter(predicate).coalesce(1).write.parquet(table_path, mode="append")
    old = files_as_shards(spark, table_path)
    new, transfers = reshard(
        old, old.equal_capacities(3), str(tmp_path / "new"), blocks_per_shard=50
    )
    assert [transfer[:2] for transfer in transfers] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 1),
        (2, 2),
    ]
    assert set(collect_tuples(old.manifest.filter("shard > 0"), *ENTRY_COLUMNS)) < set(
        collect_tuples(new.manifest, *ENTRY_COLUMNS)
    )
    assert new.sizes() == pytest.approx(
        dict(enumerate(old.equal_capacities(3))), rel=0.03
    )
    before, after = (
        collect_tuples(shards.read(), "doc_id", "shard", "slot")
        for shards in (old, new)
    )
    assert before[600:] == after[600:]

    merged, _ = reshard(new, [10**9, 0], str(tmp_path / "fewer"))
    assert list(merged.sizes()) == [0]
    assert collect_tuples(
        open_shards(spark, str(tmp_path / "fewer")).read(), *docs.columns
    ) == collect_tuples(docs)


def test_small_transfer_rewrites_only_last_file_of_shard(spark, tmp_path):
    docs = make_documents(spark, (generate_text(i, 20) for i in range(400)))
    docs.repartition(4).write.parquet(str(tmp_path / "four"))
    merged, _ = reshard(
        files_as_shards(spark, str(tmp_path / "four")), [10**9], str(tmp_path / "one")
    )
    total = merged.sizes()[0]
    split, _ = reshard(
        merged, [total - total // 10, total // 10], str(tmp_path / "two")
    )
    before = collect_tuples(merged.manifest, "first_slot", "file")
    assert set(before) - set(collect_tuples(split.manifest, "first_slot", "file")) == {
        before[-1]
    }
    assert split.sizes()[1] == pytest.approx(total / 10, rel=0.05)
    assert collect_tuples(split.read(), *docs.columns) == collect_tuples(docs)
    assert_contiguous_slots(collect_tuples(split.read(), "shard", "slot"))


def test_shards_within_capacity_are_not_rewritten(spark, tmp_path):
    make_documents(spark, ["a", "b"]).write.parquet(str(tmp_path / "old"))
    old = files_as_shards(spark, str(tmp_path / "old"))
    new, _ = reshard(old, [100, 100], str(tmp_path / "new"))
    assert collect_tuples(new.manifest, *ENTRY_COLUMNS) == collect_tuples(
        old.manifest, *ENTRY_COLUMNS
    )


def test_preserves_all_edge_case_rows(spark, tmp_path, odd_docs):
    odd_docs.write.parquet(str(tmp_path / "old"))
    old = files_as_shards(spark, str(tmp_path / "old"))
    result = reshard(old, old.equal_capacities(24), str(tmp_path / "new"))[0].read()
    assert_columns_preserved(result, "shard", "slot")
    assert collect_tuples(result, *odd_docs.columns[:4]) == collect_tuples(
        odd_docs, *odd_docs.columns[:4]
    )
    assert_contiguous_slots(collect_tuples(result, "shard", "slot"))


def test_empty_input_produces_empty_shards(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert resharded_documents(spark, str(tmp_path)).isEmpty()
