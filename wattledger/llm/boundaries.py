r"""Pre-tokenize texts into pieces for byte-pair encoding, without using a regular expression.

A split rule is a small finite-state automaton over character classes. Each character therefore defines
a state transition function. Because function composition is associative, a prefix scan of table lookups
computes the state at every character in a batch of texts at once.

`keep_spaces` splits like     's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
`isolate_spaces` splits like  's|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\s
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import binary_array, string_buffers

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Suffixes that follow the apostrophe in English contractions.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last four require lookahead: whitespace followed by non-whitespace, and an apostrophe
# followed by a one- or two-letter contraction suffix.
LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT_QUOTE, LONG_QUOTE = (
    CLASSES
) = range(8)
# Automaton states. The first four mean the automaton is inside a run of the class with the same value.
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    CLOSED,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

# Maps (state, character class) to (next state, whether the character starts a new piece).
SplitRule = Callable[[int, int], tuple[int, bool]]


def keep_spaces(state: int, kind: int) -> tuple[int, bool]:
    """Group each run of one character class into a piece, including up to one leading space."""
    if kind == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return CLOSED if state == ONE_TO_GO else ONE_TO_GO, False
    if kind in (LAST_SPACE, LAST_BLANK):
        return AFTER_SPACE if kind == LAST_SPACE else CLOSED, True
    if kind in (SHORT_QUOTE, LONG_QUOTE):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return ONE_TO_GO if kind == SHORT_QUOTE else TWO_TO_GO, True
    return kind, state not in (kind, AFTER_SPACE)


def isolate_spaces(state: int, kind: int) -> tuple[int, bool]:
    """Split like `keep_spaces`, but make each digit and whitespace character a separate piece."""
    return (
        (CLOSED, True)
        if kind in (NUMBER, BLANK, LAST_SPACE, LAST_BLANK)
        else keep_spaces(state, kind)
    )


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset of the last one."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _code_point_classes() -> np.ndarray:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_characters.encode(), np.uint8)
    characters = binary_array(data, _character_starts(data)).cast(pa.string())
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[list(map(ord, WHITE_SPACE))] = BLANK
    return classes


def _prefix_scan(function_ids: np.ndarray, compose_table: np.ndarray) -> np.ndarray:
    """Compose every prefix of a sequence of transition functions, in O(n) work and O(log n) steps."""
    if len(function_ids) < 2:
        return function_ids
    scanned = function_ids.copy()
    scanned[1::2] = _prefix_scan(
        compose_table[function_ids[:-1:2], function_ids[1::2]], compose_table
    )
    scanned[2::2] = compose_table[scanned[1:-1:2], function_ids[2::2]]
    return scanned


class Splitter:
    """Pre-tokenizer that compiles a split rule into lookup tables."""

    def __init__(self, rule: SplitRule):
        self.classes = _code_point_classes()
        # Each class has a start-of-text variant that ignores the incoming state.
        transitions = [
            [rule(CLOSED if is_first else s, kind) for s in STATES]
            for is_first in (False, True)
            for kind in CLASSES
        ]
        self.starts_piece = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )
        generators = [tuple(state for state, _ in row) for row in transitions]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = set(generators)
        while (
            new_functions := {
                compose(fn, step) for fn in functions for step in generators
            }
            - functions
        ):
            functions |= new_functions
        function_ids = {function: i for i, function in enumerate(sorted(functions))}
        self.function_of = np.array(
            [function_ids[step] for step in generators], np.uint8
        )
        self.compose = np.array(
            [
                [function_ids[compose(first, second)] for second in function_ids]
                for first in function_ids
            ],
            np.uint8,
        )
        self.state_after = np.array(
            [function[CLOSED] for function in function_ids], np.uint8
        )

    def _classify(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, given the start index of each text."""

        def lookahead(values: np.ndarray, fill_value: int) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[text_starts - 1] = fill_value
            return shifted

        kinds = self.classes[code_points]
        last_blanks = np.flatnonzero(
            (kinds == BLANK) & (lookahead(kinds, BLANK) != BLANK)
        )
        kinds[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        quotes = np.flatnonzero(code_points == ord("'"))
        next_code_points = lookahead(code_points, 0)
        next_two = np.column_stack(
            [next_code_points[quotes], lookahead(next_code_points, 0)[quotes]]
        )
        for suffix in CONTRACTIONS:
            matches = (next_two[:, : len(suffix)] == list(map(ord, suffix))).all(axis=1)
            kinds[quotes[matches]] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        kinds[text_starts] += len(CLASSES)
        return kinds

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts as byte slices, and the offsets of each text's pieces."""
        data, text_offsets = string_buffers(texts)
        char_offsets = _character_starts(data)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        kinds = self._classify(
            code_points, np.searchsorted(char_offsets, np.unique(text_offsets)[:-1])
        )
        states = self.state_after[_prefix_scan(self.function_of[kinds], self.compose)]
        piece_offsets = char_offsets[
            np.append(self.starts_piece[kinds, np.roll(states, 1)], True)
        ]
        return binary_array(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )
