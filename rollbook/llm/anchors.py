"""Minimizer-based bucketing of text suffixes, so that those with a common prefix share a bucket.

A suffix's *window* is its first `window_bytes` bytes, and its *anchor* is the substring with the
minimum hash in that window (a minimizer; Roberts et al., 2004). Equal windows have equal anchors.
Adjacent windows usually share an anchor, so a run of suffixes is shuffled as one short text chunk.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    is_run_start,
    mix64,
    window_hashes,
    window_minima,
)
from rollbook.llm.blocks import Texts

# Cap the run length, since periodic text can repeat the same anchor indefinitely.
_MAX_RUN_LENGTH = 256

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of suffixes sharing an anchor: text index, block offset, count and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def where(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return self._make(values[selector] for values in self)


def find_anchor_runs(texts: Texts, anchor_bytes: int, window_bytes: int) -> Runs:
    """Group suffixes into runs by anchor occurrence, skipping those shorter than a full window."""
    hashes = window_hashes(texts.data, anchor_bytes)
    hashes_with_positions = hashes & ~_POSITION_MASK
    hashes_with_positions |= np.arange(len(hashes), dtype=np.uint64)
    minimizers = window_minima(hashes_with_positions, window_bytes - anchor_bytes + 1)

    stops = np.maximum(texts.offsets[1:] - window_bytes + 1, texts.offsets[:-1])
    boundaries = np.concatenate((texts.offsets, stops))
    start_mask = is_run_start(minimizers)
    start_mask[boundaries[boundaries < len(start_mask)]] = True
    starts = np.flatnonzero(start_mask)
    anchors = mix64(hashes[minimizers[starts] & _POSITION_MASK])
    runs = Runs(
        texts.owners(starts), starts, np.diff(starts, append=len(minimizers)), anchors
    )
    return runs.where(starts < stops[runs.owners])


def extract_chunks(
    texts: Texts, runs: Runs, window_bytes: int
) -> tuple[Runs, pa.Array]:
    """Merge adjacent runs with the same anchor, up to a maximum length, and extract their bytes."""
    cumulative_gaps = runs.starts - lengths_to_offsets(runs.counts)[:-1]
    group_starts = np.flatnonzero(is_run_start(runs.anchors, cumulative_gaps))
    group_sizes = np.add.reduceat(runs.counts, group_starts)
    n_chunks = -(-group_sizes // _MAX_RUN_LENGTH)
    chunk_offsets = expand_ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_RUN_LENGTH
    runs = runs.where(np.repeat(group_starts, n_chunks))
    counts = np.minimum(
        np.repeat(group_sizes, n_chunks) - chunk_offsets, _MAX_RUN_LENGTH
    )
    runs = runs._replace(starts=runs.starts + chunk_offsets, counts=counts)

    lengths = counts + window_bytes - 1
    chunks = Texts(
        texts.data[expand_ranges(runs.starts, lengths)], lengths_to_offsets(lengths)
    )
    return runs, chunks.to_arrow()
