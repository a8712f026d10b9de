"""NumPy utilities for runs, ranges and sliding windows."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and those that differ from the previous one in any key."""
    start_mask = np.zeros(len(keys[0]), dtype=bool)
    start_mask[:1] = True
    for key in keys:
        start_mask[1:] |= key[1:] != key[:-1]
    return start_mask


def is_in_duplicate_run(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of two or more, given a mask of run starts."""
    duplicate_mask = ~start_mask
    duplicate_mask[:-1] |= ~start_mask[1:]
    return duplicate_mask


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    repeated = np.empty(len(values), dtype=bool)
    repeated[order] = is_in_duplicate_run(is_run_start(values[order]))
    return repeated


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with a bijective 64-bit mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO_64
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    return mixed


def extend_rolling_hashes(
    hashes: np.ndarray, values: np.ndarray, shift: int = 1
) -> np.ndarray:
    """Extend each polynomial hash with a value that spans `shift` positions."""
    extended = hashes * pow(_GOLDEN_RATIO_64, shift, 1 << 64)
    extended += values
    return extended


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width`, in about log2(width) passes."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = extend_rolling_hashes(hashes[:-step], hashes[step:], covered)
        covered += step
    hashes ^= hashes >> 31
    hashes *= _MIX_MULTIPLIERS[0]
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
