"""Vectorised pre-tokenization for byte-level BPE, using array operations instead of a regex.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Each code point is assigned a character class, and
the pattern's lookahead is encoded in those classes by shifting arrays. A small DFA then finds the
pre-token boundaries. Its transitions compose associatively, so a prefix scan computes all states.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.arrays import binary_array, code_points

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these as whitespace, but Unicode and SPLIT_PATTERN do not.
INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"
SURROGATES = slice(0xD800, 0xE000)


class CharClass(IntEnum):
    """The context-dependent character class of a code point."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    SPACE = 3
    LEADING_BLANK = 4  # a space before non-whitespace; part of the following pre-token
    LAST_SPACE = 5  # other whitespace before non-whitespace; forms its own pre-token
    QUOTE_AND_ONE = 6  # an apostrophe before a one-letter contraction suffix
    QUOTE_AND_TWO = 7
    END = 8  # end-of-text sentinel


class State(IntEnum):
    """DFA state: which characters can extend the current pre-token."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    SPACES = 4
    ANYTHING = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


def piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the pre-token boundaries in concatenated UTF-8 texts.

    ``class_table`` is the lookup table from ``code_point_kinds``. No pre-token spans two texts.
    """
    if not len(data):
        return np.zeros(1, np.int64)
    char_offsets = _utf8_start_offsets(data)
    text_ends = np.searchsorted(char_offsets, text_offsets[1:])
    sentinel_positions = text_ends + np.arange(len(text_ends))
    char_codes = np.insert(code_points(data.tobytes().decode()), text_ends, 0)
    char_classes = class_table.take(char_codes)
    char_classes[sentinel_positions] = CharClass.END
    _apply_lookahead(char_classes, char_codes)
    class_to_transition, composition_table, boundary_table = _build_automaton()
    prefixes = _prefix_scan(class_to_transition.take(char_classes), composition_table)
    is_start = np.concatenate(
        [[True], _pair_lookup(boundary_table, prefixes[:-1], char_classes[1:])]
    )
    return np.append(char_offsets[np.delete(is_start, sentinel_positions)], len(data))


@cache
def code_point_kinds() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other."""
    char_codes = np.delete(np.arange(sys.maxunicode + 1, dtype=np.uint32), SURROGATES)
    data = np.frombuffer(char_codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(
        data, np.append(_utf8_start_offsets(data), len(data))
    ).cast(pa.string())
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    class_table[char_codes[np.array(pc.utf8_is_alpha(characters))]] = CharClass.LETTER
    class_table[char_codes[np.array(pc.utf8_is_numeric(characters))]] = CharClass.NUMBER
    class_table[char_codes[np.array(pc.utf8_is_space(characters))]] = CharClass.SPACE
    class_table[code_points(INFORMATION_SEPARATORS)] = CharClass.OTHER
    return class_table


def _utf8_start_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _apply_lookahead(char_classes: np.ndarray, char_codes: np.ndarray) -> None:
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == CharClass.SPACE.value)
        & (char_classes[1:] < CharClass.SPACE.value)
    )
    char_classes[last_spaces] = np.where(
        char_codes[last_spaces] == ord(" "),
        CharClass.LEADING_BLANK,
        CharClass.LAST_SPACE,
    )
    apostrophes = np.flatnonzero(char_codes == ord("'"))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[char_codes[positions + offset] == ord(letter)]
        char_classes[positions] = (
            CharClass.QUOTE_AND_ONE if len(suffix) == 1 else CharClass.QUOTE_AND_TWO
        )


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if state == State.TWO_LETTERS and char_class == CharClass.LETTER:
        return State.ONE_LETTER, False
    if state == State.ONE_LETTER and char_class == CharClass.LETTER:
        return State.NOTHING, False
    if char_class in (CharClass.QUOTE_AND_ONE, CharClass.QUOTE_AND_TWO):
        if state in (State.OTHERS, State.ANYTHING):
            return State.OTHERS, False
        return (
            State.ONE_LETTER
            if char_class == CharClass.QUOTE_AND_ONE
            else State.TWO_LETTERS
        ), True
    if char_class == CharClass.LEADING_BLANK:
        return State.ANYTHING, True
    if char_class in (CharClass.LAST_SPACE, CharClass.END):
        return State.NOTHING, True
    next_state = (State.OTHERS, State.LETTERS, State.NUMBERS, State.SPACES)[char_class]
    return next_state, state not in (next_state, State.ANYTHING)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate the state transition functions that strings can induce and build lookup tables.

    Returns each character class's transition id, the composition table for pairs of transitions,
    and a table of whether a character class starts a pre-token after a given prefix transition.
    """
    char_steps = [
        tuple(_transition(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    transitions = list(dict.fromkeys(char_steps))
    for transition in transitions:
        successors = dict.fromkeys(
            tuple(step[state] for state in transition) for step in char_steps
        )
        transitions.extend(
            successor for successor in successors if successor not in transitions
        )
    composition_table = np.zeros((256, 256), np.uint8)
    boundary_table = np.zeros((256, 256), bool)
    for i, first in enumerate(transitions):
        for j, second in enumerate(transitions):
            composition_table[i, j] = transitions.index(
                tuple(second[state] for state in first)
            )
        boundary_table[i, : len(CharClass)] = [
            _transition(first[State.NOTHING], char_class)[1] for char_class in CharClass
        ]
    return (
        np.array([transitions.index(step) for step in char_steps], np.uint8),
        composition_table,
        boundary_table,
    )


def _prefix_scan(transitions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix of ``transitions`` with linear work and logarithmic depth."""
    if len(transitions) < 2:
        return transitions
    prefixes = transitions.copy()
    prefixes[1::2] = _prefix_scan(
        _pair_lookup(composition_table, transitions[:-1:2], transitions[1::2]),
        composition_table,
    )
    prefixes[2::2] = _pair_lookup(
        composition_table, prefixes[1:-1:2], transitions[2::2]
    )
    return prefixes


def _pair_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take((rows.astype(np.uint16) << 8) | columns)
