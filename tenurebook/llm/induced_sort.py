"""Build a shard's suffix array by induced sorting (SA-IS), and compute its permuted LCP array.

A suffix is S-type if it is smaller than the next suffix, and L-type if it is larger. An LMS
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

import numpy as np

from tenurebook.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

EMPTY = -1
# A scan processes up to 2 ** STEP_BITS slots per vectorised step.
STEP_BITS = 15
# One vectorised step costs about as much as processing this many slots in a scalar loop.
STEP_COST = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    return _sort_suffixes(text)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of positive symbols terminated by a single zero sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    by_first_symbol = (
        np.sort(text[lms_starts].astype(np.int64) << 32 | lms_starts) & 0xFFFFFFFF
    )
    suffix_array = buckets.induce(by_first_symbol)
    sorted_lms = suffix_array[is_lms[suffix_array]]
    lms_ranks = _rank_lms_substrings(text, lms_starts, sorted_lms)
    if lms_ranks.max() + 1 < len(lms_ranks):
        sorted_lms = lms_starts[_sort_suffixes(lms_ranks)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes in a run of equal symbols have the same type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    starts = run_starts(ties - np.arange(len(ties)))
    lengths = np.diff(starts, append=len(ties))
    is_s_type[ties] = np.repeat(is_s_type[ties[starts] + lengths], lengths)
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring."""
    by_start = np.zeros(len(text), np.int32)
    by_start[lms_starts] = np.diff(lms_starts, append=len(text))
    lengths = by_start[sorted_lms]
    # Skip each substring's last symbol: it starts the next substring, which breaks any tie.
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_length]
    left = concat_ranges(sorted_lms[same_length], sizes)
    right = left + np.repeat(
        sorted_lms[same_length + 1] - sorted_lms[same_length], sizes
    )
    differs = np.ones(len(sorted_lms) - 1, bool)
    differs[same_length] = np.logical_or.reduceat(
        text[left] != text[right], sizes_to_offsets(sizes)[:-1]
    )
    by_start[sorted_lms] = sizes_to_offsets(differs)
    return by_start[lms_starts]


class _Buckets:
    """Suffix array buckets by first symbol, each holding L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        self._bounds = sizes_to_offsets(np.bincount(text))
        # The symbol preceding each suffix if it is L-type (larger) or S-type (smaller), else zero.
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)
        l_counts = np.bincount(self._larger_before, minlength=len(self._bounds) - 1)
        l_counts[0] = 0
        type_counts = np.column_stack(
            [l_counts, np.diff(self._bounds) - l_counts]
        ).ravel()
        self._for_larger = np.repeat(np.tile([True, False], len(l_counts)), type_counts)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        suffix_array = self._for_larger * EMPTY
        symbols = self._text[sorted_lms].astype(np.int64)
        lms_cumsum = np.cumsum(np.bincount(symbols, minlength=len(self._bounds) - 1))
        suffix_array[
            (self._bounds[1:] - lms_cumsum)[symbols] + np.arange(len(sorted_lms))
        ] = sorted_lms
        _induce_sort(suffix_array, self._larger_before, self._bounds[:-1].copy())
        reversed_array = np.where(self._for_larger[::-1], suffix_array[::-1], EMPTY)
        # The sentinel is the smallest suffix, and the only one not induced by another.
        reversed_array[-1] = len(suffix_array) - 1
        _induce_sort(
            reversed_array, self._smaller_before, len(suffix_array) - self._bounds[1:]
        )
        return reversed_array[::-1]


def _induce_sort(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the suffix array, inserting each suffix's predecessor at the head of its bucket.

    Slots before the first empty one are final, so they are processed in one vectorised step.
    Periodic text fills its slots only just ahead of the scan, so those regions fall back to a
    scalar loop.
    """
    slot_view, symbol_view, head_view = map(
        memoryview, (suffix_array, prev_symbols, heads)
    )
    indices = np.arange(1 << STEP_BITS)
    cursor, batch_size = 0, 1024
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + batch_size]
        gap = batch.argmin()
        if batch[gap] == EMPTY:
            batch = batch[:gap]
        if len(batch) < STEP_COST:
            for suffix in slot_view[cursor : cursor + 2 * STEP_COST]:
                if symbol := symbol_view[suffix]:
                    slot_view[head_view[symbol]] = suffix - 1
                    head_view[symbol] += 1
            cursor, batch_size = cursor + 2 * STEP_COST, 1024
            continue
        cursor = cursor + len(batch)
        batch_size = min(4 * len(batch) + 1024, 1 << STEP_BITS)
        symbols = prev_symbols.take(batch)
        (inducing,) = (symbols > 0).nonzero()
        if not len(inducing):
            continue
        sort_keys = symbols.take(inducing).astype(np.int64) << STEP_BITS | inducing
        sort_keys.sort()
        symbols = sort_keys >> STEP_BITS
        offsets = indices[: len(sort_keys)]
        slots = heads.take(symbols) + offsets
        slots[1:] -= np.maximum.accumulate((symbols[1:] != symbols[:-1]) * offsets[1:])
        suffix_array[slots] = batch.take(sort_keys & (1 << STEP_BITS) - 1) - 1
        heads[symbols] = slots + 1


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    A value is one less than the previous position's unless the bytes preceding the two suffixes
    differ, so only those pairs are compared, eight bytes at a time.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(size + 9, "<u8", padded, strides=(1,))
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    pending = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessor])

    match_end = np.zeros(size, np.int64)
    offset = 0
    while len(pending):
        left = pending + offset
        right = predecessor[pending] + offset
        diff_bits = uint64_view[left] ^ uint64_view[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matched_bytes = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_end[pending] = left + matched_bytes
        pending = pending[matched_bytes == 8]
        offset = offset + 8
    return np.maximum.accumulate(match_end) - np.arange(size)
