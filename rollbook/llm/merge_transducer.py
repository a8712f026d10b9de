"""Token counting with BPE merges compiled into a deterministic byte-level transducer.

A state is the suffix of the current pre-token whose tokenisation could still change with more
input. Each transition stores the number of tokens it finalises and the number it emits if the
pre-token ends there. The state space is finite but too large to enumerate, so transitions are
compiled lazily and the table is reset when it is full.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from rollbook.llm.arrays import expand_ranges
from rollbook.llm.blocks import Texts
from rollbook.llm.scans import prefix_scan

CHUNK_BYTES = 32
MAX_ROWS = 500_000

_START_STATE = 0
_NO_MERGE = 1 << 62

# A transition is bit-packed as (next state, pending token count, emitted token count). The two
# counts are never both zero, so zero marks a transition that has not been compiled yet.
_COUNT_BITS = 16
_COUNT_MASK = (1 << _COUNT_BITS) - 1


class MergeTransducer:
    """Counts BPE tokens by splitting pre-tokens into chunks and processing them in lockstep.

    Each state sees few distinct bytes, so the transition table has two levels of 16 columns, one
    level per nibble. `max_rows` bounds its memory use.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_rows: int = MAX_ROWS
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = {left + right for left, right in merges}
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._most_rows = max_rows
        self._forget()

    def count(self, pre_tokens: Texts) -> np.ndarray:
        """Count the tokens in each pre-token. Pre-tokens may have any non-zero length."""
        if self._rows_used > self._most_rows:
            self._forget()
        chunk_counts = -(-np.diff(pre_tokens.offsets) // CHUNK_BYTES)
        chunk_offsets = (
            expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_BYTES
        )
        starts = np.repeat(pre_tokens.offsets[:-1], chunk_counts) + chunk_offsets
        is_last = np.append(chunk_offsets, 0)[1:] == 0

        maps = self._chunk_maps(
            pre_tokens.data, is_last, np.append(starts, len(pre_tokens.data))
        )
        return np.diff(prefix_scan(maps, _compose)[is_last, 0, 1], prepend=0)

    def _chunk_maps(
        self, data: np.ndarray, is_last: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Map each chunk and possible entry state to an exit state and a token count.

        Entry states are indexed per chunk, with 0 for the start state. All chunks first run from
        the start state in one batch. Each is then rerun from every other exit state of the previous
        chunk until no new states appear. BPE resynchronises quickly, so this takes few iterations.
        """
        exit_states, counts = self._run(
            data, is_last, bounds[:-1], bounds[1:], _START_STATE
        )
        slots: dict[int, dict[int, int]] = defaultdict(lambda: {_START_STATE: 0})
        cache: dict[tuple, tuple[int, int]] = {}
        cells = []
        frontier = [
            (c, 0, exit_states[c].item(), counts[c].item())
            for c in np.flatnonzero(exit_states).tolist()
        ]
        while frontier:
            worklist = {}
            for chunk, slot, state, count in frontier:
                next_slots = slots[chunk + 1]
                if state not in next_slots:
                    next_slots[state] = len(next_slots)
                    content = data[bounds[chunk + 1] : bounds[chunk + 2]].tobytes()
                    key = (state, content, is_last[chunk + 1])
                    worklist[chunk + 1, next_slots[state]] = key
                cells.append((chunk, slot, next_slots[state], count))

            # Cache the results, since periodic text repeats the same few keys.
            if misses := {
                key: chunk for (chunk, _), key in worklist.items() if key not in cache
            }:
                chunks = np.array(list(misses.values()))
                states = [key[0] for key in misses]
                starts, stops = bounds[chunks], bounds[chunks + 1]
                results = self._run(data, is_last[chunks], starts, stops, states)
                cache.update(zip(misses, np.transpose(results).tolist()))
            frontier = [(*cell, *cache[key]) for cell, key in worklist.items()]

        maps = np.zeros(
            (len(counts), max(map(len, slots.values()), default=1), 2), dtype=np.int64
        )
        maps[:, 0, 1] = counts
        cells = np.array(cells, dtype=np.int64).reshape(-1, 4)
        maps[cells[:, 0], cells[:, 1]] = cells[:, 2:]
        return maps

    def _run(
        self,
        data: np.ndarray,
        is_last: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        entry_states: int | list[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the chunks in lockstep and return their exit states and emitted token counts."""
        longest_first = np.argsort((starts - stops).astype(np.int16), kind="stable")
        positions = starts[longest_first]
        transitions = (
            np.broadcast_to(entry_states, len(starts))[longest_first] << 2 * _COUNT_BITS
        )
        counts = np.zeros(len(starts), dtype=np.int64)
        for num_active in len(starts) - np.bincount(stops - starts).cumsum()[:-1]:
            states = transitions[:num_active] >> 2 * _COUNT_BITS
            transitions[:num_active] = self._transitions(
                states, data.take(positions[:num_active])
            )
            counts[:num_active] += transitions[:num_active] & _COUNT_MASK
            positions[:num_active] += 1

        transitions[longest_first], counts[longest_first] = (
            transitions.copy(),
            counts.copy(),
        )
        pending = transitions >> _COUNT_BITS & _COUNT_MASK
        return (
            np.where(is_last, _START_STATE, transitions >> 2 * _COUNT_BITS),
            counts + pending * is_last,
        )

    def _transitions(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        rows = self._rows.take(states * 16 + (symbols >> 4))
        transitions = self._steps.take(rows * 16 + (symbols & 15))
        if not transitions.all():
            missing = np.flatnonzero(transitions == 0)
            keys, inverse = np.unique(
                states[missing] * 256 + symbols[missing], return_inverse=True
            )
            compiled = [self._compile(*divmod(key, 256)) for key in keys.tolist()]
            transitions[missing] = np.array(compiled)[inverse]
        return transitions

    def _compile(self, state: int, byte: int) -> int:
        """Compile one transition and store it in the table.

        For any continuation, the last token starting within the pending bytes is either complete or
        a prefix of a longer token, and the bytes before it are tokenised as if the input ended
        there. Boundaries common to all of these cases are therefore final.
        """
        pending = self._pending[state] + bytes([byte])
        finalised = boundaries = self._boundaries(pending)
        for start in range(len(pending)):
            if pending[start:] in self._unfinished:
                if boundaries >> start & 1:
                    finalised &= (2 << start) - 1
                elif finalised > 1:
                    prefix = pending[:start]
                    if prefix not in self._heads:
                        self._heads[prefix] = self._boundaries(prefix)
                    finalised &= self._heads[prefix]
        next_state = self._state(pending[finalised.bit_length() - 1 :])
        transition = (
            next_state << _COUNT_BITS | boundaries.bit_count() - finalised.bit_count()
        )
        transition = transition << _COUNT_BITS | finalised.bit_count() - 1

        if not (row := self._rows[state, byte >> 4]):
            row = self._rows[state, byte >> 4] = self._rows_used
            self._rows_used += 1
            self._steps = _ensure_capacity(self._steps, self._rows_used)
        self._steps[row, byte & 15] = transition
        return transition

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
            self._rows = _ensure_capacity(self._rows, len(self._pending))
        return self._states[pending]

    def _boundaries(self, text: bytes) -> int:
        """Apply merges by rank and return a bitmask where bit i marks a token boundary at byte i."""
        get_rank = self._ranks.get
        tokens = [text[i : i + 1] for i in range(len(text))]
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while (min_rank := min(ranks, default=_NO_MERGE)) != _NO_MERGE:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), _NO_MERGE)
        boundaries = 1
        for token in reversed(tokens):
            boundaries = boundaries << len(token) | 1
        return boundaries

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": _START_STATE}
        self._heads: dict[bytes, int] = {}
        self._rows = np.zeros((1, 16), dtype=np.int32)
        self._steps = np.zeros((1, 16), dtype=np.int64)
        self._rows_used = 1


def _ensure_capacity(table: np.ndarray, num_rows: int) -> np.ndarray:
    return (
        table if num_rows <= len(table) else np.pad(table, ((0, num_rows // 2), (0, 0)))
    )


def _compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    flat_indices = np.arange(len(later))[:, None] * later.shape[1] + earlier[:, :, 0]
    composed = later.reshape(-1, 2).take(flat_indices, axis=0)
    composed[:, :, 1] += earlier[:, :, 1]
    return composed
