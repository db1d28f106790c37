"""How many tokens each source is to supply, and from which of its documents' membership patterns.

These are sums over sources and patterns, never over documents, so they are solved in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: int
) -> dict[Source, float]:
    """Allocate `total` by weight, redistributing any excess over a source's cap to the others.

    If the caps of all positive-weight sources sum to less than `total`, the rest is unallocated.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")
    shares = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    targets = dict.fromkeys(weights, 0.0)
    budget = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        target = min(budget * shares[source] / remaining_weight, caps[source])
        targets[source] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def route_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, Counter]:
    """Allocate tokens from each pattern to its sources using min-cost max-flow.

    A pattern can supply its size once per epoch, with each epoch costing more than the previous
    one, and a source accepts up to its quota. All other edges have zero cost, so any augmenting
    path from the earliest epoch that has one is a minimum-cost path. Successive shortest paths can
    therefore be found epoch by epoch. The flow is optimal for any convex repetition cost.
    """
    network = _FlowNetwork(quotas)
    for epoch in range(1, max_epochs + 1):
        for pattern, size in sizes.items():
            network.offer(pattern, epoch * size - network.flows[pattern].total())
    return {
        pattern: +Counter(
            {source: network.flows[pattern][source] for source in pattern}
        )
        for pattern in sizes
    }


class _FlowNetwork:
    """Bipartite network that tracks the current `flows` from patterns to sources.

    Augmenting paths are searched over sources, since there are far fewer sources than patterns.
    """

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.flows: dict[Pattern, Counter] = defaultdict(Counter)
        self._wanted = Counter(quotas)
        # `_movable[a][b]` lists patterns that have sent flow to source a and could reroute it to b.
        self._movable = defaultdict(lambda: defaultdict(list))
        # Sources that cannot reach an unmet quota. This is permanent, as no later path enters them.
        self._closed: set[Source] = set()

    def offer(self, pattern: Pattern, tokens: int) -> None:
        """Route up to `tokens` from `pattern` along augmenting paths to unmet quotas."""
        while tokens and (path := self._path(pattern)):
            reverse_edges = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            end = path[-1][1]
            bottleneck = min(
                tokens,
                self._wanted[end],
                *(self.flows[supplier][source] for supplier, source in reverse_edges),
            )
            for supplier, source in path:
                if not self.flows[supplier][source]:
                    for neighbour in supplier:
                        self._movable[source][neighbour].append(supplier)
                self.flows[supplier][source] += bottleneck
            for supplier, source in reverse_edges:
                self.flows[supplier][source] -= bottleneck
            self._wanted[end] -= bottleneck
            tokens -= bottleneck

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find the shortest augmenting path from `start` to an unmet quota by breadth-first search.

        Return its (pattern, source) edges, or an empty list if there is none. Each pattern after
        the first reroutes flow from the previous edge's source to its own edge's source.
        """
        paths = {
            source: [(start, source)] for source in start if source not in self._closed
        }
        for source, path in paths.items():
            if self._wanted[source] > 0:
                return path
        frontier = deque(paths)
        while frontier:
            source = frontier.popleft()
            for neighbour, suppliers in self._movable[source].items():
                while suppliers and not self.flows[suppliers[-1]][source]:
                    suppliers.pop()
                if (
                    suppliers
                    and neighbour not in paths
                    and neighbour not in self._closed
                ):
                    paths[neighbour] = [*paths[source], (suppliers[-1], neighbour)]
                    if self._wanted[neighbour] > 0:
                        return paths[neighbour]
                    frontier.append(neighbour)
        self._closed.update(paths)
        return []
