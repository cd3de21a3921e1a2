"""A word-level suffix automaton over a shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

_ROOT = 0
_SEPARATOR = 0
_STATE_BITS = 31


class Passage(NamedTuple):
    """A contiguous sequence of words from a document. Passages sort in corpus order."""

    document: tuple
    start: int
    words: list[bytes]


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every contiguous word sequence in the shard and stores its first end position.

    For n words it has fewer than 2n states and 3n transitions.
    """

    documents: list[tuple]
    symbols: dict[bytes, int]
    transitions: dict[int, int]
    links: array
    lengths: array
    first_ends: array

    @classmethod
    def build(cls, passages: Iterable[Passage]) -> SuffixAutomaton:
        passages = sorted(passages)
        documents = sorted({passage.document for passage in passages})
        symbols: dict[bytes, int] = {}
        edges = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [0]

        def extend(last: int, symbol: int, position: int) -> int:
            new_state, state = len(edges), last
            edges.append({})
            links.append(_ROOT)
            lengths.append(lengths[last] + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (next_state := edges[state].setdefault(symbol, new_state))
                == new_state
            ):
                state = links[state]
            if state < 0:
                return new_state
            if lengths[next_state] == lengths[state] + 1:
                links[new_state] = next_state
                return new_state
            clone = len(edges)
            edges.append(edges[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[next_state])
            links[next_state] = links[new_state] = clone
            while state >= 0 and edges[state][symbol] == next_state:
                edges[state][symbol] = clone
                state = links[state]
            return new_state

        last = _ROOT
        for passage in passages:
            start_position = _passage_position(documents, passage)
            for position, word in enumerate(passage.words, start_position):
                last = extend(
                    last, symbols.setdefault(word, len(symbols) + 1), position
                )
            last = extend(last, _SEPARATOR, start_position + len(passage.words))
        transitions = {
            symbol << _STATE_BITS | state: target
            for state, targets in enumerate(edges)
            for symbol, target in targets.items()
        }
        state_arrays = array("i", links), array("i", lengths), array("q", first_ends)
        return cls(documents, symbols, transitions, *state_arrays)

    def matching_statistics(self, passage: Passage) -> list[int]:
        """Return, for each word, the length of the longest earlier match that ends with it.

        An earlier match lies in this shard and ends in an earlier document, or at an earlier word
        of the same document.
        """
        get_transition = self.transitions.get
        first_ends = self.first_ends
        state, length, match_lengths = _ROOT, 0, []
        symbols = map(self.symbols.get, passage.words)
        for position, symbol in enumerate(
            symbols, _passage_position(self.documents, passage)
        ):
            while True:
                target = symbol and get_transition(symbol << _STATE_BITS | state)
                if target and first_ends[target] < position:
                    state, length = target, length + 1
                    break
                if state == _ROOT:
                    break
                state = self.links[state]
                length = self.lengths[state]
            match_lengths.append(length)
        return match_lengths


def _passage_position(documents: list[tuple], passage: Passage) -> int:
    """Return a sort key for the passage's first word among the words of the shard's documents."""
    rank = bisect_left(documents, passage.document) + bisect_right(
        documents, passage.document
    )
    return (rank << 32) + passage.start
