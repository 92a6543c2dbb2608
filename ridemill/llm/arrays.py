"""NumPy helpers shared by several operators."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def minimum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among all elements with the same key."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    min_values = np.empty_like(values)
    min_values[order] = np.repeat(np.minimum.reduceat(values[order], starts), lengths)
    return min_values
