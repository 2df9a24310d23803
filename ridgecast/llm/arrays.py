"""NumPy helpers for hashing and for segmented arrays: many short lists concatenated into one flat array."""

import numpy as np

# The odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with a bijective mixing function."""
    mixed = values + GOLDEN_GAMMA
    for multiplier in _MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(32)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one value with ``ufunc``. Empty segments reduce to 0."""
    is_nonempty = sizes > 0
    reduced = ufunc.reduceat(values, sizes_to_offsets(sizes)[:-1][is_nonempty])
    result = np.zeros(len(sizes), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def sort_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a copy with each segment sorted in ascending order."""
    sorted_values = values.copy()
    for segment in np.split(sorted_values, sizes_to_offsets(sizes)[1:-1]):
        segment.sort()
    return sorted_values


def deduplicate_segments(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment sizes."""
    sorted_values = sort_segments(values, sizes)
    offsets = sizes_to_offsets(sizes)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return sorted_values[is_first], reduce_segments(np.add, is_first, sizes)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Look up ``queries`` in the sorted ``keys``, returning the matching ``values`` or ``default`` if absent."""
    if not len(keys):
        return np.full(queries.shape, default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
