"""Lexicographically smallest shortest paths through sequences of steps, by prefix doubling, for use within tasks.

At each *step*, every state has the same number of outgoing arcs, sorted by label. An arc leads to a state in the same
step or the next one. A *node* is a (step, state, exit) triple, where exit is the target state at the sequence's end.

A backward pass computes each node's cost-to-go, and hence its optimal arcs. Nodes are then ranked by the first label of
their lexicographically smallest optimal path, then by the first two, four and so on: each round ranks the pairs of a
node's own rank and the rank of the node it points to, then doubles the pointer. The final ranks order entire paths, and
the jump pointers reconstruct a path in a logarithmic number of rounds.
"""

from typing import NamedTuple

import numpy as np


class Path(NamedTuple):
    """Ordered arcs of one path per sequence. ``offsets`` delimits sequences; steps are relative to each one's start."""

    offsets: np.ndarray
    step: np.ndarray
    label: np.ndarray
    cost: np.ndarray
    entry: np.ndarray
    exit: np.ndarray


class ShortestPaths:
    """Shortest-path ``costs`` and lexicographic ``ranks`` by sequence, entry and exit. Infinite cost means no path.

    ``arc_costs`` and ``heads`` are indexed by step, state and label, and ``lengths`` splits the steps into sequences.
    A head is the arc's target state, offset by the number of states if it is in the next step. Costs must be integers,
    and positive for arcs within a step.
    """

    def __init__(
        self, arc_costs: np.ndarray, heads: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._n_states = n_states = arc_costs.shape[1]
        # One layer per step, plus a terminal layer without arcs after each sequence.
        ends = np.cumsum(lengths)
        arc_costs = np.insert(arc_costs, ends, np.inf, axis=0)
        heads = np.insert(heads, ends, 0, axis=0)
        self._firsts = ends - lengths + np.arange(len(lengths))
        cost_to_go = _costs_to_go(arc_costs, heads, self._firsts, lengths)

        heads = heads + n_states * np.arange(len(heads))[:, None, None]
        labels = (
            arc_costs[..., None] + cost_to_go.reshape(-1, n_states)[heads]
        ).argmin(axis=2)
        self._labels = labels.ravel()
        self._paid = np.take_along_axis(arc_costs, labels, 2).ravel()
        self._goes_on = np.isfinite(self._paid + cost_to_go.ravel())
        successors = np.take_along_axis(heads, labels, 2) * n_states + np.arange(
            n_states
        )
        self._pointers = [
            np.where(self._goes_on, successors.ravel(), np.arange(successors.size))
        ]

        ranks = (self._labels + 1) * self._goes_on
        while self._goes_on[pointer := self._pointers[-1]].any():
            ranks = np.unique(ranks << 32 | ranks[pointer], return_inverse=True)[1]
            self._pointers.append(pointer[pointer])
        self.costs, self.ranks = (
            cost_to_go[self._firsts],
            ranks.reshape(cost_to_go.shape)[self._firsts],
        )

    def best_exits(self, entry_states: np.ndarray) -> np.ndarray:
        """Return the lowest-cost exit state for each sequence's entry state, breaking ties by lowest rank."""
        index = np.arange(len(entry_states)), entry_states
        return np.lexsort((self.ranks[index], self.costs[index]))[:, 0]

    def follow(self, entry_states: np.ndarray, exit_states: np.ndarray) -> Path:
        """Reconstruct each sequence's best path from entry to exit state, doubling the known prefix every round."""
        nodes = (
            self._firsts * self._n_states + entry_states
        ) * self._n_states + exit_states
        sequence_ids = np.flatnonzero(self._goes_on[nodes])
        nodes = nodes[sequence_ids]
        for pointer in self._pointers:
            has_next = self._goes_on[pointer[nodes]]
            nodes = np.append(nodes, pointer[nodes[has_next]])
            sequence_ids = np.append(sequence_ids, sequence_ids[has_next])
        order = np.argsort(sequence_ids, kind="stable")
        nodes = nodes[order]
        sequence_ids = sequence_ids[order]
        layers, states = np.divmod(nodes // self._n_states, self._n_states)
        next_states = self._pointers[0][nodes] // self._n_states % self._n_states
        offsets = np.searchsorted(
            sequence_ids, np.arange(len(entry_states) + 1)
        ).astype(np.int32)
        return Path(
            offsets,
            layers - self._firsts[sequence_ids],
            self._labels[nodes],
            self._paid[nodes],
            states,
            next_states,
        )


def _costs_to_go(
    arc_costs: np.ndarray, heads: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the minimum cost by layer, state and exit in one backward pass, vectorised over all sequences."""
    n_states = arc_costs.shape[1]
    direct_costs = np.where(
        heads[..., None] == np.arange(2 * n_states), arc_costs[..., None], np.inf
    ).min(axis=2)
    same_step_costs, next_step_costs = np.split(direct_costs, 2, axis=2)
    for _ in range(n_states - 1):
        next_step_costs = np.minimum(
            next_step_costs, _min_plus_product(same_step_costs, next_step_costs)
        )
    cost_to_go = np.empty_like(next_step_costs)
    cost_to_go[starts + lengths] = np.where(np.eye(n_states), 0, np.inf)
    for depth in range(1, lengths.max(initial=0) + 1):
        layers = (starts + lengths - depth)[lengths >= depth]
        cost_to_go[layers] = _min_plus_product(
            next_step_costs[layers], cost_to_go[layers + 1]
        )
    return cost_to_go


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the batched min-plus product of two stacks of matrices."""
    return (left[..., None] + right[:, None]).min(axis=2)
