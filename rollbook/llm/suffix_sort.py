"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a periodic
sample of suffixes is ranked up front. The rest are sorted one bucket at a time on at most their
first `PERIOD` bytes. Remaining ties are broken by shifting both suffixes by less than `PERIOD` onto
sampled positions and comparing those ranks. Memory use is therefore the sample plus one bucket, and
long repeats cost no more than short ones.
"""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import is_run_start, is_in_duplicate_run

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

WORD_BYTES = 4

_SUFFIXES_PER_BUCKET = 32_768
_SAMPLES_PER_SPLITTER = 32


class SuffixSorter:
    """Sorts selected suffixes of a byte block, which must be smaller than 2 GiB."""

    def __init__(self, data: np.ndarray) -> None:
        num_periods = len(data) // PERIOD + 2
        padded = np.zeros((num_periods + 1) * PERIOD + WORD_BYTES, dtype=np.uint8)
        padded[: len(data)] = data
        self._words = np.ndarray(len(padded) - WORD_BYTES, ">u4", padded, strides=(1,))

        remainders = np.arange(PERIOD)
        in_cover = np.isin((remainders[:, None] + remainders) % PERIOD, COVER)
        self._shifts = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        self._slots = np.searchsorted(COVER, remainders)
        self._ranks = self._rank_sample(
            (np.arange(num_periods)[:, None] * PERIOD + COVER).ravel()
        )

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = _SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in order, in buckets partitioned by first word."""
        first_words = self._words[starts].astype(np.uint32)
        sample = np.sort(first_words[:: max(bucket_size // _SAMPLES_PER_SPLITTER, 1)])
        splitters = np.unique(sample[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER])
        bucket_ids = np.searchsorted(splitters, first_words)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            order = self._by_first_period(starts[bucket_ids == bucket_id])
            while len(order.tied):
                order.refine(self._sides_of_pivots(order))
            yield order.suffixes

    def opens_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Flag each suffix that differs from the previous one within its first `length` bytes."""
        matching = np.arange(1, len(suffixes))
        for offset in (length - WORD_BYTES, *range(0, length - WORD_BYTES, WORD_BYTES)):
            words = self._words[offset:]
            matching = matching[
                words[suffixes[matching]] == words[suffixes[matching - 1]]
            ]
        is_new_prefix = np.ones(len(suffixes), dtype=bool)
        is_new_prefix[matching] = False
        return is_new_prefix

    def _by_first_period(self, starts: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(starts)
        for offset in range(0, PERIOD, WORD_BYTES):
            order.refine(self._words[offset:][order.suffixes[order.tied]])
        return order

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. Shifting by whole periods stays within the sample."""
        order = self._by_first_period(sample)
        ranks = np.empty(len(sample), dtype=np.int32)
        ranks[self._in_sample(order.suffixes)] = order.ranks
        step = len(COVER)
        while len(tied := order.tied):
            idx = self._in_sample(order.suffixes[tied])
            # Suffixes that end within the step sort before the rest, shortest first.
            next_ranks = len(sample) + ranks.take(idx + step, mode="clip")
            order.refine(
                np.where(idx + step < len(sample), next_ranks, len(sample) - 1 - idx)
            )
            ranks[self._in_sample(order.suffixes[tied])] = order.ranks[tied]
            step *= 2
        return ranks

    def _sides_of_pivots(self, order: "_PartialOrder") -> np.ndarray:
        """Compare each tied suffix to its group's middle one: 0 if less, 1 if equal, else 2."""
        suffixes = order.suffixes[order.tied]
        group_starts = np.flatnonzero(is_run_start(order.ranks[order.tied]))
        group_sizes = np.diff(group_starts, append=len(suffixes))
        pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
        shifts = self._shifts[suffixes % PERIOD, pivots % PERIOD]
        ranks, pivot_ranks = (
            self._ranks[self._in_sample(x + shifts)] for x in (suffixes, pivots)
        )
        return np.sign(ranks - pivot_ranks) + 1

    def _in_sample(self, positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return periods * len(COVER) + self._slots[positions - periods * PERIOD]


class _PartialOrder:
    """Partially sorted suffixes. Tied suffixes share their group's start index as their rank."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes.copy()
        self.ranks = np.zeros(len(suffixes), dtype=np.int64)
        self.tied = np.arange(len(suffixes))

    def refine(self, keys: np.ndarray) -> None:
        """Sort within all tie groups at once, given one 32-bit key per index in `tied`."""
        keys = self.ranks[self.tied] << 32 | keys
        order = np.argsort(keys, kind="stable")
        self.suffixes[self.tied] = self.suffixes[self.tied[order]]
        is_group_start = is_run_start(keys[order])
        self.ranks[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        self.tied = self.tied[is_in_duplicate_run(is_group_start)]
