"""Plan shard transfers using minimum-cost flow.

The network has a node per shard, not per document, so it is solved on the driver.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple


class ShardTransfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. No data moves if the shard ids are equal."""

    old: int
    new: int
    size: int


@dataclass(eq=False)
class ResidualArc:
    """An arc with residual capacity ``room``. Pushing flow along ``reverse`` cancels its flow."""

    head: Hashable
    room: int
    cost: int
    reverse: ResidualArc | None = None

    @property
    def flow(self) -> int:
        """The current flow along the arc."""
        return self.reverse.room


class FlowNetwork:
    """A directed graph with non-negative integer capacities and costs."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[ResidualArc]] = defaultdict(list)

    def add(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> ResidualArc:
        """Add and return an arc, whose ``flow`` can be read after ``send``."""
        arc = ResidualArc(head, capacity, cost)
        arc.reverse = ResidualArc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)
        return arc

    def send(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow using successive shortest paths."""
        while sink in (distances := self._distances(source)):
            self._saturate(source, sink, distances)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return each node's minimum cost and fewest hops at that cost, using Bellman-Ford."""
        distances = {source: (0, 0)}
        updated = {source: None}
        while updated:
            frontier, updated = updated, {}
            for node in frontier:
                cost, hops = distances[node]
                for arc in self._arcs[node]:
                    new_distance = (cost + arc.cost, hops + 1)
                    if arc.room and new_distance < distances.get(arc.head, (inf, 0)):
                        distances[arc.head] = new_distance
                        updated[arc.head] = None
        return distances

    def _saturate(
        self,
        source: Hashable,
        sink: Hashable,
        distances: Mapping[Hashable, tuple[int, int]],
    ) -> None:
        """Push a blocking flow along the shortest paths, pruning saturated and dead-end arcs."""
        admissible_arcs = {
            node: [
                arc
                for arc in self._arcs[node]
                if distances.get(arc.head) == (cost + arc.cost, hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        stack = [source]
        while admissible_arcs[source]:
            if stack[-1] == sink:
                path = [admissible_arcs[node][-1] for node in stack[:-1]]
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.reverse.room += bottleneck
                stack = [source]
            elif not (candidates := admissible_arcs[stack[-1]]):
                stack.pop()
                admissible_arcs[stack[-1]].pop()
            elif candidates[-1].room:
                stack.append(candidates[-1].head)
            else:
                candidates.pop()


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = 4,
) -> list[ShardTransfer]:
    """Plan minimum-cost transfers from shards of ``sizes`` to shards 0, 1, ... of ``capacities``.

    Leaving a byte in place is free. Moving it costs 1, or ``cross_zone_cost`` between shards in
    different ``zones``, such as racks or regions. Transfers are routed through one hub per zone,
    which avoids an arc for every pair of shards.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError("The capacities are too small for the data.")
    get_zone = (zones or {}).get
    network = FlowNetwork()
    in_place_arcs = {}
    inbound_arcs = defaultdict(list)
    outbound_arcs = defaultdict(list)
    for new, capacity in enumerate(capacities):
        network.add(("new", new), "sink", capacity)
        arc = network.add(("hub", get_zone(new)), ("new", new), capacity)
        inbound_arcs[get_zone(new)].append((new, arc))
    for old, size in sorted(sizes.items()):
        network.add("source", ("old", old), size)
        in_place_arcs[old] = network.add(("old", old), ("new", old), size)
        for zone in inbound_arcs:
            cost = 1 if zone == get_zone(old) else cross_zone_cost
            outbound_arcs[zone].append(
                (old, network.add(("old", old), ("hub", zone), size, cost))
            )
    network.send("source", "sink")

    transfers = [
        ShardTransfer(old, old, arc.flow)
        for old, arc in in_place_arcs.items()
        if arc.flow
    ]
    for zone, senders in outbound_arcs.items():
        receivers = deque(
            (new, arc.flow) for new, arc in inbound_arcs[zone] if arc.flow
        )
        for old, arc in senders:
            supply = arc.flow
            while supply:
                new, demand = receivers.popleft()
                transfers.append(ShardTransfer(old, new, size := min(supply, demand)))
                supply -= size
                if demand > size:
                    receivers.appendleft((new, demand - size))
    return sorted(transfers)
