r"""Regex-free pre-tokenization for byte-level BPE.

Splits texts into the same pieces (pre-tokens) as the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class
defines a transition function on a small finite-state machine. Function composition is associative,
so a prefix scan computes the state before every code point in O(log n) array passes. That state
and the character class determine whether a new piece starts there.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from partkin.llm.arrays import binary_array

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LEADING_SPACE = 4
    """A space before a non-whitespace character; becomes the prefix of that character's piece."""
    LAST_BLANK = 5
    """Any other whitespace before a non-whitespace character; forms its own piece."""
    SHORT_CONTRACTION = 6
    """An apostrophe followed by a one-letter contraction suffix."""
    LONG_CONTRACTION = 7


class State(IntEnum):
    BETWEEN = 0
    IN_OTHERS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_BLANKS = 4
    AFTER_SPACE = 5
    OWES_ONE = 6
    OWES_TWO = 7


_START_STATE_BY_CLASS = {
    CharClass.OTHER: State.IN_OTHERS,
    CharClass.LETTER: State.IN_LETTERS,
    CharClass.NUMBER: State.IN_NUMBERS,
    CharClass.BLANK: State.IN_BLANKS,
    CharClass.LEADING_SPACE: State.AFTER_SPACE,
    CharClass.LAST_BLANK: State.BETWEEN,
    CharClass.SHORT_CONTRACTION: State.OWES_ONE,
    CharClass.LONG_CONTRACTION: State.OWES_TWO,
}


def _next_state(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether this code point starts a new piece."""
    if char_class == CharClass.LETTER and state in (State.OWES_ONE, State.OWES_TWO):
        return State.OWES_ONE if state == State.OWES_TWO else State.BETWEEN, False
    if char_class >= CharClass.SHORT_CONTRACTION and state in (
        State.AFTER_SPACE,
        State.IN_OTHERS,
    ):
        char_class = CharClass.OTHER
    continues_piece = char_class <= CharClass.BLANK and state in (
        State.AFTER_SPACE,
        _START_STATE_BY_CLASS[char_class],
    )
    return _START_STATE_BY_CLASS[char_class], not continues_piece


class _TransitionTable:
    """Composition table for all transition functions that a sequence of classes can produce.

    Functions are identified by index. The per-class transitions come first, followed by the
    transitions for the same classes at the start of a text.
    """

    def __init__(self) -> None:
        transitions = [
            tuple(_next_state(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        transitions += [
            (_next_state(State.BETWEEN, char_class)[0],) * len(State)
            for char_class in CharClass
        ]
        generators = list(transitions)
        for first in transitions:
            compositions = {self._then(first, second) for second in generators}
            transitions.extend(sorted(compositions.difference(transitions)))
        self._composed = np.zeros((256, 256), np.uint8)
        for i, first in enumerate(transitions):
            for j, second in enumerate(transitions):
                self._composed[i, j] = transitions.index(self._then(first, second))
        self._states = np.array(
            [transition[State.BETWEEN] for transition in transitions], np.uint8
        )
        self._begins = np.array(
            [
                _next_state(state, char_class)[1]
                for state in State
                for char_class in CharClass
            ]
        )

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first.astype(np.uint16) << 8 | second)

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under composition, in O(n) work."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def piece_begins(
        self, char_classes: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        transitions = char_classes.copy()
        transitions[text_starts] += len(CharClass)
        prev_states = np.roll(self._states.take(self._scan(transitions)), 1)
        prev_states[text_starts] = State.BETWEEN
        return self._begins.take(prev_states * len(CharClass) + char_classes)


_get_transition_table = cache(_TransitionTable)


def _code_point_starts(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


@cache
def _build_char_class_table() -> np.ndarray:
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    data = all_code_points.decode("utf-32-le", "replace").encode()
    offsets = np.append(_code_point_starts(data), len(data))
    characters = binary_array(data, offsets).cast(pa.large_string())
    char_classes = np.full(len(characters), CharClass.OTHER, np.uint8)
    char_classes[np.asarray(pc.utf8_is_alpha(characters))] = CharClass.LETTER
    char_classes[np.asarray(pc.utf8_is_numeric(characters))] = CharClass.NUMBER
    char_classes[np.asarray(pc.utf8_is_space(characters))] = CharClass.BLANK
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    char_classes[0x1C:0x20] = CharClass.OTHER
    return char_classes


def _classify_code_points(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    char_classes = _build_char_class_table().take(code_points)
    is_whitespace = char_classes == CharClass.BLANK
    precedes_non_whitespace = is_whitespace & ~np.roll(is_whitespace, -1)
    precedes_non_whitespace[text_offsets[1:] - 1] = False
    indices = np.flatnonzero(precedes_non_whitespace)
    char_classes[indices] = np.where(
        code_points[indices] == ord(" "), CharClass.LEADING_SPACE, CharClass.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in CONTRACTIONS:
        indices = apostrophes[remaining_chars >= len(suffix)]
        for lookahead, letter in enumerate(suffix, 1):
            indices = indices[code_points[indices + lookahead] == ord(letter)]
        char_classes[indices] = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )
    return char_classes


def find_piece_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece in concatenated UTF-8 texts, plus the end offset."""
    starts = _code_point_starts(data)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    nonempty_offsets = np.unique(np.searchsorted(starts, text_offsets))
    is_piece_start = _get_transition_table().piece_begins(
        _classify_code_points(code_points, nonempty_offsets), nonempty_offsets[:-1]
    )
    return np.append(starts[np.flatnonzero(is_piece_start)], len(data))
