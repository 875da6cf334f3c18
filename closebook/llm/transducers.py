"""Deterministic weighted finite-state transducers, with weights summed along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

Arc = tuple[Hashable, Any, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function ``(state, input) -> (next state, output, weight)``."""

    start: Hashable
    arc: Callable[[Any, Any], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, feeding it this transducer's output and summing the weights."""

        def composed_arc(states: tuple, symbol: Any) -> Arc:
            next_state, intermediate, weight = self.arc(states[0], symbol)
            other_next_state, output, other_weight = other.arc(states[1], intermediate)
            return (next_state, other_next_state), output, weight + other_weight

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(self, alphabet: Sequence) -> ArcTable:
        """Precompute all reachable arcs, so each symbol costs one lookup even after composition."""
        state_ids = {self.start: 0}
        states = [self.start]
        rows = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            rows.append([(state_ids[target], weight) for target, _, weight in arcs])
        return ArcTable(rows)


@dataclass(frozen=True)
class ArcTable:
    """Transition table of ``(next state, weight)`` by state and symbol ID. The start state is 0."""

    arcs: list[list[tuple[int, float]]]

    def weights(self, symbols: Iterable[int]) -> list[float]:
        """Return the weight of each arc traversed while reading ``symbols``."""
        state, weights = 0, []
        for symbol in symbols:
            state, weight = self.arcs[state][symbol]
            weights.append(weight)
        return weights
