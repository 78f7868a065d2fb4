"""Min-cost flow allocation of tokens from document groups to per-source quotas.

A *pattern* is the set of sources that a group of documents belongs to. Arcs run from a supply node
to each pattern, from each pattern to its sources, and from each source to a sink, with the source's
quota as capacity. Only supply arcs have a cost: each pattern has one per sixteenth of an epoch,
and the n-th costs n per token. The marginal cost of repeating data therefore increases.
"""

from collections import defaultdict
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

ARCS_PER_EPOCH = 16


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the token count from each pattern to each source in a minimum-cost maximum flow.

    Uses successive shortest paths. A path's cost equals that of its supply arc, so arcs are added
    in cost order and each level is saturated by breadth-first search. If shared documents cannot
    satisfy all competing sources, those listed first take priority.
    """
    graph = _ResidualGraph(sizes)
    remaining = dict(quotas)
    for cost in range(1, max_epochs * ARCS_PER_EPOCH + 1):
        graph.open(
            {pattern: size * cost // ARCS_PER_EPOCH for pattern, size in sizes.items()}
        )
        for source in remaining:
            while remaining[source] and (
                amount := graph.augment(source, remaining[source])
            ):
                remaining[source] -= amount
    return graph.flow


class _ResidualGraph:
    """The current flow and the residual capacities used to find augmenting paths."""

    def __init__(self, patterns: Mapping[Pattern, int]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self._spare: dict[Pattern, int] = {}
        self._with_spare: dict[Source, list[Pattern]] = {}
        # Maps recipient -> donor -> patterns whose flow can be rerouted from donor to recipient.
        self._transfers = defaultdict(lambda: defaultdict(dict))

    def open(self, capacities: Mapping[Pattern, int]) -> None:
        """Raise each pattern's total supply capacity to the given value."""
        self._with_spare = defaultdict(list)
        for pattern, capacity in capacities.items():
            self._spare[pattern] = capacity - sum(self.flow[pattern].values())
            for source in pattern:
                self._with_spare[source].append(pattern)

    def augment(self, target: Source, demand: int) -> int:
        """Push up to ``demand`` tokens to ``target`` along one path and return the amount."""
        paths = {target: []}
        queue = [target]
        for source in queue:
            candidates = self._with_spare[source]
            while candidates and not self._spare[candidates[-1]]:
                candidates.pop()
            if candidates:
                return self._push(candidates[-1], source, paths[source], demand)
            for donor, patterns in self._transfers[source].items():
                if patterns and donor not in paths:
                    paths[donor] = [
                        *paths[source],
                        (next(reversed(patterns)), donor, source),
                    ]
                    queue.append(donor)
        return 0

    def _push(
        self, origin: Pattern, first_source: Source, path: list[tuple], demand: int
    ) -> int:
        capacities = (self.flow[pattern][donor] for pattern, donor, _ in path)
        amount = min(demand, self._spare[origin], *capacities)
        self._spare[origin] -= amount
        self._add(origin, first_source, amount)
        for pattern, donor, recipient in path:
            self._add(pattern, donor, -amount)
            self._add(pattern, recipient, amount)
        return amount

    def _add(self, pattern: Pattern, source: Source, amount: int) -> None:
        self.flow[pattern][source] += amount
        for recipient in pattern:
            if self.flow[pattern][source]:
                self._transfers[recipient][source][pattern] = True
            else:
                del self._transfers[recipient][source][pattern]
