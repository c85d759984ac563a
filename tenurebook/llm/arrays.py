"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique 64-bit hashes and inverse indices. Very rarely, a hash is listed twice.

    Sorting on the high bits, with each hash's index packed into the low bits, is several times
    faster than an argsort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    is_new = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_new[1:])
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_hashes[is_new], inverse


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each list of values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


class Spans:
    """Overlapping or adjacent ranges in a ragged array, merged within each list only."""

    def __init__(
        self, starts: np.ndarray, ends: np.ndarray, list_offsets: np.ndarray
    ) -> None:
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        list_indices = np.searchsorted(list_offsets, starts, "right") - 1
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts[1:] > max_ends[:-1]) | (
            list_indices[1:] != list_indices[:-1]
        )
        self.starts = starts[is_start]
        self.ends = max_ends[np.roll(is_start, -1)]
        self.lists = list_indices[is_start]
        self._origins = list_offsets[self.lists]
        self._offsets = np.searchsorted(self.lists, np.arange(len(list_offsets)))

    def sizes(self) -> np.ndarray:
        """Return the number of elements covered by spans in each list."""
        return np.diff(sizes_to_offsets(self.ends - self.starts)[self._offsets])

    def to_arrow(self) -> pa.ListArray:
        """Return each list's spans as structs with a zero-based ``start`` and exclusive ``end``."""
        bounds = [self.starts - self._origins, self.ends - self._origins]
        return to_list_array(
            self._offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )
