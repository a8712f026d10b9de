"""The pre-tokenization regex of byte-level tokenizers, compiled into a deterministic transducer.

The pattern matches English contractions; runs of letters, digits or other symbols with an optional
leading space; and runs of whitespace, excluding the last character if more text follows. It has
one character of lookahead, so a transition may split before the current or previous character.
"""

from enum import IntEnum
from itertools import product

import numpy as np
from tokenizers.pre_tokenizers import PreTokenizer

from rollbook.llm.blocks import Texts
from rollbook.llm.scans import prefix_scan

_Class = IntEnum("_Class", "MARK LETTER DIGIT SPACE BLANK QUOTE STMD RV E L", start=0)
_State = IntEnum(
    "_State", "START LETTERS DIGITS MARKS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)

_CUT_HERE, _CUT_BEFORE_LAST = 1, 2

# Characters that appear as literals in the pattern.
_LITERAL_CHAR_CLASSES = {
    " ": _Class.SPACE,
    "'": _Class.QUOTE,
    "stmd": _Class.STMD,
    "rv": _Class.RV,
    "e": _Class.E,
    "l": _Class.L,
}

# Transitions for the contractions 's, 't, 'm, 'd, 're, 've and 'll.
_CONTRACTIONS = {
    (_State.QUOTE, _Class.STMD): _State.START,
    (_State.QUOTE, _Class.RV): _State.QUOTE_RV,
    (_State.QUOTE, _Class.L): _State.QUOTE_L,
    (_State.QUOTE_RV, _Class.E): _State.START,
    (_State.QUOTE_L, _Class.L): _State.START,
}

# The state after the first character of a pre-token. Letter classes default to LETTERS.
_ENTRY_STATE_BY_CLASS = {
    _Class.MARK: _State.MARKS,
    _Class.DIGIT: _State.DIGITS,
    _Class.SPACE: _State.SPACE,
    _Class.BLANK: _State.BLANK,
    _Class.QUOTE: _State.QUOTE,
}

# Unicode has no letters, digits or whitespace among the surrogates or beyond its fourth plane.
_SCRIPT_RANGES = (range(0xD800), range(0xE000, 0x40000))
_NUM_CODE_POINTS = 0x110000
_PROBE_LENGTH = 2048


class SplitTransducer:
    """Finite-state transducer that finds pre-token boundaries.

    Each character class has two input symbols: one for the first character of a text and one for
    any other position. All state maps that symbol sequences can produce are assigned ids up front,
    so composing two maps is a single table lookup.
    """

    def __init__(self, pre_tokenizer: PreTokenizer) -> None:
        self._classes = _character_classes(pre_tokenizer)
        self._first_of_text = len(_Class)
        transitions = np.array(
            [
                [
                    _transition(state, char_class, is_text_start)
                    for is_text_start, char_class in product((False, True), _Class)
                ]
                for state in _State
            ]
        )
        symbol_maps = [tuple(column) for column in transitions[:, :, 0].T.tolist()]
        map_ids = _enumerate_compositions(symbol_maps)
        self._maps = np.array(
            [map_ids[state_map] for state_map in symbol_maps], dtype=np.int32
        )
        self._composed = np.array(
            [
                [map_ids[_compose_state_maps(earlier, later)] for later in map_ids]
                for earlier in map_ids
            ],
            np.int32,
        )
        end_states = [state_map[_State.START] for state_map in map_ids]
        self._cuts = transitions[end_states, :, 1].astype(np.uint8)

    def starts(self, texts: Texts) -> np.ndarray:
        """Return the starting byte offset of each pre-token in `texts.data`."""
        code_points, byte_offsets = texts.characters()
        symbols = np.append(self._classes.take(code_points), np.uint8(0))
        symbols[np.searchsorted(byte_offsets, texts.offsets)] += self._first_of_text

        def compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
            return self._composed.take(earlier * len(self._composed) + later)

        prefix_maps = prefix_scan(self._maps.take(symbols[:-1]), compose)
        emitted = self._cuts.take(prefix_maps * self._cuts.shape[1] + symbols[1:])
        split_flags = emitted & _CUT_BEFORE_LAST
        split_flags[1:] |= emitted[:-1] & _CUT_HERE
        split_flags[:1] = _CUT_HERE
        return byte_offsets.compress(split_flags > 0)


def _transition(
    state: _State, char_class: _Class, is_text_start: bool
) -> tuple[_State, int]:
    """Return the next state and the split flags emitted by the transition."""
    entry_state = _ENTRY_STATE_BY_CLASS.get(char_class, _State.LETTERS)
    if not is_text_start and (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        # The contraction did not match, so the previous letter starts a new word.
        next_state, split_flags = _transition(_State.LETTERS, char_class, is_text_start)
        return next_state, split_flags | _CUT_BEFORE_LAST
    if is_text_start:
        return entry_state, _CUT_HERE

    continuation_state = _State.MARKS if char_class is _Class.QUOTE else entry_state
    whitespace_states = (_State.SPACE, _State.BLANK)
    if state in whitespace_states and entry_state in whitespace_states:
        return entry_state, 0
    if state is _State.SPACE:
        return continuation_state, _CUT_BEFORE_LAST
    if state is _State.BLANK:
        return entry_state, _CUT_BEFORE_LAST | _CUT_HERE
    if continuation_state is (_State.MARKS if state is _State.QUOTE else state):
        return continuation_state, 0
    return entry_state, _CUT_HERE


def _compose_state_maps(earlier: tuple, later: tuple) -> tuple:
    return tuple(later[state] for state in earlier)


def _enumerate_compositions(symbol_maps: list[tuple]) -> dict[tuple, int]:
    seen, frontier = set(), set(symbol_maps)
    while frontier:
        seen |= frontier
        frontier = {
            _compose_state_maps(earlier, later)
            for earlier in frontier
            for later in symbol_maps
        } - seen
    return {state_map: map_id for map_id, state_map in enumerate(sorted(seen))}


def _character_classes(pre_tokenizer: PreTokenizer) -> np.ndarray:
    """Classify every code point by probing the pre-tokenizer, to match its Unicode version."""
    probe_classes = {"a": _Class.LETTER, "0": _Class.DIGIT, "!": _Class.MARK}

    def classify(character: str) -> _Class:
        matches = (
            probe
            for probe in probe_classes
            if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1
        )
        return probe_classes.get(next(matches, None), _Class.BLANK)

    classes = np.full(_NUM_CODE_POINTS, _Class.MARK, dtype=np.uint8)
    for code_points in _SCRIPT_RANGES:
        for offset in range(0, len(code_points), _PROBE_LENGTH):
            batch = [
                code
                for code in code_points[offset : offset + _PROBE_LENGTH]
                if chr(code) != " "
            ]
            for _, (start, stop) in pre_tokenizer.pre_tokenize_str(
                "".join(map(chr, batch))
            ):
                classes[batch[start:stop]] = classify(chr(batch[start]))
    for characters, char_class in _LITERAL_CHAR_CLASSES.items():
        classes[list(characters.encode())] = char_class
    return classes
