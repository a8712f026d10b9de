"""Parallel prefix scan for composing state maps.

The state map of an input segment gives a transducer's end state for each start state. Composition
is associative, so the state at every input position can be computed in a logarithmic number of
vectorised steps instead of a sequential pass.
"""

from collections.abc import Callable

import numpy as np


def prefix_scan(
    maps: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the inclusive scan: item i combines maps 0 to i using `compose(earlier, later)`."""
    if len(maps) < 2:
        return maps
    pair_prefixes = prefix_scan(compose(maps[:-1:2], maps[1::2]), compose)
    prefixes = maps.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = compose(pair_prefixes[: (len(maps) - 1) // 2], maps[2::2])
    return prefixes
