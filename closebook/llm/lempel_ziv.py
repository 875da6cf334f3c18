"""Relative Lempel-Ziv parsing of word sequences against one indexed block of reference text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Factor(NamedTuple):
    """A word span ``[start, stop)`` that matches the reference at offset ``source``."""

    start: int
    stop: int
    source: int


class ReferenceIndex:
    """A suffix automaton over a sequence of word IDs (Blumer et al., 1985).

    Following any substring of the reference from state 0 reaches a state that stores the end offset
    of its first occurrence. The automaton has at most two states per word and is built in linear
    time.
    """

    def __init__(self, words: Sequence[int]):
        transitions: list[dict[int, int]] = [{}]
        suffix_link = [-1]
        max_length = [0]
        first_stop = [0]
        last = 0
        for stop, word in enumerate(words, 1):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(stop)
            first_stop.append(stop)
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_link[state]
            if state < 0:
                continue
            if max_length[next_state] == max_length[state] + 1:
                suffix_link[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            first_stop.append(first_stop[next_state])
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = suffix_link[state]
        self._moves = transitions
        self._first_stop = first_stop

    def longest_factor(
        self, words: Sequence[int], start: int, stop: int, source_limit: int
    ) -> Factor:
        """Return the longest prefix of ``words[start:stop]`` found in the reference.

        The match must start at a reference offset below ``source_limit``.
        """
        transitions = self._moves
        first_stop = self._first_stop
        state = 0
        length = 0
        for position in range(start, min(stop, len(words))):
            next_state = transitions[state].get(words[position])
            if next_state is None or first_stop[next_state] - length > source_limit:
                break
            state, length = next_state, length + 1
        return Factor(start, start + length, first_stop[state] - length)

    def long_factors(
        self,
        words: Sequence[int],
        min_length: int,
        source_limit_fn: Callable[[int], int],
    ) -> Iterator[Factor]:
        """Yield factors covering exactly the words in any match of at least ``min_length`` words.

        A match at ``start`` must begin at a reference offset below ``source_limit_fn(start)``.
        Greedy parsing can split such a match, so each factor boundary is checked: if a match spans
        it, the next factor begins at the start of that match.
        """

        def has_match(start: int) -> bool:
            stop = start + min_length
            return (
                self.longest_factor(words, start, stop, source_limit_fn(start)).stop
                == stop
            )

        start, last_start = 0, len(words) - min_length
        while start <= last_start:
            factor = self.longest_factor(
                words, start, len(words), source_limit_fn(start)
            )
            if factor.stop - start >= min_length:
                yield factor
            boundary = max(factor.stop, start + 1)
            candidate_starts = range(
                max(start, boundary - min_length) + 1, min(boundary, last_start + 1)
            )
            start = next(filter(has_match, candidate_starts), boundary)
