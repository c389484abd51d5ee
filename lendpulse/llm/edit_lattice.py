"""Shortest path search over an edit lattice using bidirectional Dijkstra.

A node is a `(step, state)` pair. Each step has transitions that either advance to the next step or stay on it.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

Node = tuple[int, int]
EditPath = tuple[int, str]


class Transition(NamedTuple):
    """A state transition with its cost and audit letter. Non-advancing transitions must have a positive cost."""

    source: int
    target: int
    cost: int
    letter: str
    advances: bool = True


Lattice = Sequence[Sequence[Transition]]


class _Search:
    """One direction of the search. Tracks the minimum `(cost, audit)` between its origin and each settled node."""

    def __init__(self, lattice: Lattice, origin: Node, direction: int):
        self._lattice = lattice
        self._direction = direction
        # Break cost ties by steps from the origin, so all zero-cost edges into a node are relaxed before it settles.
        self._heap = [(0, direction * origin[0], "", origin)]
        self.settled: dict[Node, EditPath] = {}

    @property
    def frontier(self) -> float:
        """Lower bound on the cost of any unsettled node."""
        return self._heap[0][0] if self._heap else math.inf

    def settle_next(self) -> Iterator[tuple[Node, EditPath]]:
        """Settle the lowest-cost node and yield `(node, path)` for it and each of its neighbors."""
        cost, _, audit, node = heappop(self._heap)
        if node in self.settled:
            return
        self.settled[node] = cost, audit
        yield node, (cost, audit)
        for neighbor, edge in self._moves_at(node):
            path = cost + edge.cost, (
                audit + edge.letter if self._direction > 0 else edge.letter + audit
            )
            heappush(
                self._heap, (path[0], self._direction * neighbor[0], path[1], neighbor)
            )
            yield neighbor, path

    def _moves_at(self, node: Node) -> list[tuple[Node, Transition]]:
        step, state = node
        step_edges = self._lattice[step] if step < len(self._lattice) else ()
        if self._direction > 0:
            return [
                ((step + edge.advances, edge.target), edge)
                for edge in step_edges
                if edge.source == state
            ]
        incoming = [edge for edge in step_edges if not edge.advances]
        incoming += [
            edge for edge in (self._lattice[step - 1] if step else ()) if edge.advances
        ]
        return [
            ((step - edge.advances, edge.source), edge)
            for edge in incoming
            if edge.target == state
        ]


def find_shortest_path(
    lattice: Lattice, start_state: int, end_state: int
) -> EditPath | None:
    """Return the minimum `(cost, audit)` from `start_state` to `end_state` across all steps, or None if unreachable.

    The two searches continue after they first meet, until the sum of their frontiers exceeds the best cost. By then
    every path of equal cost has been seen at a meeting node, so ties resolve to the smallest audit string.
    """
    forward, reverse = _Search(lattice, (0, start_state), 1), _Search(
        lattice, (len(lattice), end_state), -1
    )
    best = None

    def advance(search: _Search, other: _Search) -> None:
        nonlocal best
        for node, path in search.settle_next():
            if node in other.settled:
                prefix, suffix = (
                    (path, other.settled[node])
                    if search is forward
                    else (other.settled[node], path)
                )
                candidate = prefix[0] + suffix[0], prefix[1] + suffix[1]
                best = min(best or candidate, candidate)

    advance(forward, reverse)
    advance(reverse, forward)
    while (lower_bound := forward.frontier + reverse.frontier) < math.inf and (
        best is None or lower_bound <= best[0]
    ):
        advance(
            *(
                (forward, reverse)
                if len(forward.settled) <= len(reverse.settled)
                else (reverse, forward)
            )
        )
    return best


def replay_transitions(
    lattice: Lattice, start_state: int, audit: str
) -> Iterator[tuple[int, Transition]]:
    """Yield `(step, transition)` for each audit letter. A state's outgoing transitions must have distinct letters."""
    step, state = 0, start_state
    for letter in audit:
        edge = next(
            edge
            for edge in lattice[step]
            if (edge.source, edge.letter) == (state, letter)
        )
        yield step, edge
        step, state = step + edge.advances, edge.target


def collapse_lattice(lattice: Lattice, states: Sequence[int]) -> list[Transition]:
    """Collapse the shortest path between each pair of states into one transition, assigning letters in audit order.

    Audits from the same state are prefix-free, so a lattice of collapsed steps has the same shortest path.
    """
    paths = [
        (path, start, end)
        for start in states
        for end in states
        if (path := find_shortest_path(lattice, start, end))
    ]
    paths.sort(key=lambda entry: entry[0][1])
    return [
        Transition(start, end, cost, chr(ord("A") + rank))
        for rank, ((cost, _), start, end) in enumerate(paths)
    ]
