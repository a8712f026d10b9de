"""MinHash signatures and exact Jaccard similarity for lines of text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    is_run_start,
    extend_rolling_hashes,
    mix64,
    window_hashes,
)
from rollbook.llm.blocks import Texts

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two lines match if the Jaccard similarity of their character shingles is at least `threshold`.
    They become a candidate pair if all `rows` values agree in any of their signatures' `bands`.
    With the defaults, recall is 99.96% for pairs exactly at the threshold, and higher above it.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 20
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the counts be positive"
            )

    def band_keys(self, lines: Texts) -> np.ndarray:
        """Return a row of 64-bit band hashes per line. Lines must be at least one shingle long."""
        signatures = self._signatures(lines).reshape(len(lines), self.rows, self.bands)
        keys = mix64(np.tile(np.arange(self.bands), (len(lines), 1)))
        for row in range(self.rows):
            keys = extend_rolling_hashes(keys, signatures[:, row])
        return mix64(keys)

    def _signatures(self, lines: Texts) -> np.ndarray:
        """Compute one-permutation MinHash signatures, hashing each shingle once into a single bin.

        An empty bin copies the first non-empty bin in its own fixed random probe order
        (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
        """
        num_bins = self.bands * self.rows
        code_points, positions = lines.characters()
        lengths = np.diff(np.searchsorted(positions, lines.offsets))
        hashes = window_hashes(code_points, self.shingle_chars)
        bin_indices = ((hashes >> 32) * num_bins >> 32).view(np.int64)
        bin_indices += np.repeat(np.arange(len(lines)) * num_bins, lengths)[
            : len(bin_indices)
        ]
        line_boundaries = lengths_to_offsets(lengths)[1:-1, None]
        hashes[line_boundaries - np.arange(1, self.shingle_chars)] = _EMPTY

        min_hashes = np.full(len(lines) * num_bins, _EMPTY, dtype=np.uint64)
        np.minimum.at(min_hashes, bin_indices, hashes)
        signatures = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY)
        for probe_offsets in self._lenders:
            if not len(empty_bins):
                break
            signatures[empty_bins] = probed = min_hashes[
                empty_bins + probe_offsets[empty_bins % num_bins]
            ]
            empty_bins = empty_bins[probed == _EMPTY]
        return signatures

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Relative offsets of the bins to probe during densification, by attempt and bin."""
        bins = np.arange(self.bands * self.rows)
        return np.argsort(mix64(bins[:, None] * len(bins) + bins), axis=0) - bins


class ShingleSets:
    """Shingle sets for a batch of lines, each of which must be at least one shingle long.

    Shingles are dictionary-encoded rather than hashed, so similarities are exact.
    """

    def __init__(self, lines: pa.Array, width: int) -> None:
        texts = Texts.of(lines)
        code_points, positions = texts.characters()
        offsets = np.searchsorted(positions, texts.offsets)
        counts = np.diff(offsets) - width + 1
        shingle_ids = _assign_window_ids(code_points, width)[
            expand_ranges(offsets[:-1], counts)
        ]
        line_prefixes = np.arange(len(texts) + 1) << 32
        entries = np.sort(np.repeat(line_prefixes[:-1], counts) | shingle_ids)
        entries = entries[is_run_start(entries)]

        self._bounds = np.searchsorted(entries, line_prefixes)
        self._sizes = np.diff(self._bounds)
        self._shingles = entries & 0xFFFFFFFF
        self._marks = np.zeros(len(code_points), dtype=np.int32)

    def jaccard(self, line: int, start: int, stop: int) -> np.ndarray:
        """Return the Jaccard similarity between `line` and each line in [`start`, `stop`)."""
        query_shingles = self._shingles[self._bounds[line] : self._bounds[line + 1]]
        bounds = self._bounds[start : stop + 1]
        self._marks[query_shingles] = 1
        is_shared = self._marks.take(self._shingles[bounds[0] : bounds[-1]])
        self._marks[query_shingles] = 0
        intersection = np.add.reduceat(
            is_shared, bounds[:-1] - bounds[0], dtype=np.int32
        )
        return intersection / (
            len(query_shingles) + self._sizes[start:stop] - intersection
        )


def _assign_window_ids(values: np.ndarray, width: int) -> np.ndarray:
    """Assign a dense id to each sliding window of `width` values. Only equal windows share an id."""

    def factorize(ids: np.ndarray) -> np.ndarray:
        return pd.factorize(ids)[0].view(np.uint64)

    ids, current_width = values.astype(np.uint64), 1
    while current_width < width:
        if ids.max() >> 32:
            ids = factorize(ids)
        step = min(current_width, width - current_width)
        ids = ids[:-step] * (ids.max() + 1) + ids[step:]
        current_width += step
    return factorize(ids).view(np.int64)
