"""A bit-sliced index over one block of integer vectors, searched with bitmap arithmetic.

See Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (2001). A slice is a bitmap holding
one bit of one attribute for every row, so each 64-bit operation processes 64 rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Queries are batched so that each batch's bitmaps total about this many 64-bit words.
WORDS_PER_STEP = 1024


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(np.packbits(np.pad(bits, padding), -1, "little")).view(
        "<u8"
    )


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), -1, bitorder="little").view(bool)


@dataclass(frozen=True)
class SlicedBlock:
    """Rows sorted by ``ids``. ``slices[bit, attribute]`` encodes offsets from ``lows``."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray) -> "SlicedBlock":
        """Build an index from one or more rows."""
        order = np.argsort(ids)
        min_values = vectors.min(axis=0)
        deltas = (vectors[order] - min_values).T
        bit_positions = range(max(int(deltas.max()).bit_length(), 1))
        slices = [_pack_bits(deltas >> bit & 1 > 0) for bit in bit_positions]
        return SlicedBlock(ids[order], min_values, np.array(slices))

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield top-k batches of (query index, row id, inner product), excluding self-matches."""
        n_bits, n_attributes, n_words = self.slices.shape
        weights = np.zeros((len(queries), n_attributes), np.int64)
        weights[:, : queries.shape[1]] = queries[:, :n_attributes]
        # A negative weight uses the complement of its attribute, which adds a known constant.
        lookup = np.concatenate(
            [self.slices, ~self.slices, np.zeros((n_bits, 1, n_words), "<u8")], 1
        )
        biases = weights @ self.lows + np.minimum(weights, 0).sum(axis=1) * (
            (1 << n_bits) - 1
        )

        batch_size = max(WORDS_PER_STEP // n_words, 1)
        for start in range(0, len(queries), batch_size):
            sum_slices = _weighted_sum(lookup, weights[start : start + batch_size])
            eligible = _pack_bits(
                self.ids != query_ids[start : start + batch_size, None]
            )
            query, row = _select_top_k(sum_slices, eligible, k)
            scores = np.zeros(len(row), np.uint64)
            for bitmaps in reversed(sum_slices):
                scores = (
                    scores << 1
                    | bitmaps[query, row >> 6] >> (row & 63).astype(np.uint64) & 1
                )
            yield start + query, self.ids[row], scores.view(np.int64) + biases[
                start + query
            ]


def _weighted_sum(lookup: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute each query's weighted sum of the attributes as bit slices, least significant first.

    Each set bit of a weight adds its attribute's slices, shifted by that bit's position. Carry-save
    adders reduce the bitmaps at each bit position, turning three inputs into a sum and a carry.
    """
    n_attributes = weights.shape[1]
    magnitudes = np.abs(weights)
    lookup_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
    terms_by_shift = []
    for shift in range(int(magnitudes.max()).bit_length()):
        is_set = magnitudes >> shift & 1 > 0
        terms = np.sort(np.where(is_set, lookup_indices, 2 * n_attributes), axis=1)
        terms_by_shift.append(terms[:, : is_set.sum(axis=1).max()].T)

    zero = np.zeros((1, len(weights), lookup.shape[2]), lookup.dtype)
    sum_slices, carries = [], []
    for bit in count():
        shifted = [
            lookup[bit - shift][terms]
            for shift, terms in enumerate(terms_by_shift)
            if 0 <= bit - shift < len(lookup)
        ]
        if not shifted and not any(carry.any() for carry in carries):
            return sum_slices
        addends, carries = np.concatenate([zero, *shifted, *carries]), []
        while len(addends) > 1:
            if len(addends) == 2:
                addends = np.concatenate([addends, zero])
            third = len(addends) // 3
            a = addends[:third]
            b = addends[third : 2 * third]
            c = addends[2 * third : 3 * third]
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            c ^= partial_sum
            addends = addends[2 * third :]
        sum_slices.append(addends[0].copy())


def _select_top_k(
    sum_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's k highest-scoring rows, scanning from the most significant slice.

    Rows still tied after the last slice all have the cutoff score; ties are broken by row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmaps in reversed(sum_slices):
        candidates = selected | tied & bitmaps
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmaps, ~bitmaps)
    selected = _unpack_bits(selected)
    tied = _unpack_bits(tied)
    n_remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining)
    )
