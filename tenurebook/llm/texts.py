"""A contiguous byte buffer and word index for text columns, avoiding per-value Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenurebook.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
)

# Zero padding after the last text, so a multi-byte read can safely start at any of its bytes.
PADDING = 16
HASH_BATCH_SIZE = 1 << 14
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Arrow's string view layout. Strings of up to 12 bytes are stored inline.
STRING_VIEW = np.dtype([("size", "<u4"), ("head", "<u4"), ("tail_or_place", "<u8")])


def flatten_to_bytes(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a column, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TextBuffer:
    """UTF-8 texts concatenated in ``data``, each followed by a space. Nulls become empty texts."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        filled = column.cast(pa.large_binary()).fill_null(empty)
        data, self.offsets = flatten_to_bytes(
            pc.binary_join_element_wise(filled, empty, space)
        )
        self._padded = np.concatenate([data, np.zeros(PADDING, np.uint8)])
        self.data = self._padded[: len(data)]
        self.sizes = np.diff(self.offsets) - 1

    @cached_property
    def octets(self) -> np.ndarray:
        """A view of the eight bytes at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self._padded) - 7, "<u8", self._padded, strides=(1,))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryViewArray:
        """Return the byte ranges, which may overlap, as a zero-copy Arrow view array."""
        sizes = ends - starts
        views = np.empty(len(starts), STRING_VIEW)
        views["size"] = sizes
        views["head"] = self.octets[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 4)]
        views["tail_or_place"] = starts.astype(np.uint64) << 32
        inline = np.flatnonzero(sizes <= 12)
        tails = (
            self.octets[starts[inline] + 4]
            & LOW_BYTE_MASKS[np.maximum(sizes[inline] - 4, 0)]
        )
        views["tail_or_place"][inline] = tails
        buffers = [None, pa.py_buffer(views.view(np.uint8)), pa.py_buffer(self._padded)]
        return pa.Array.from_buffers(pa.binary_view(), len(views), buffers)

    def distinct_slices(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode byte ranges, returning the distinct strings and an index per range."""
        encoded = self.slices(starts, ends).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + HASH_BATCH_SIZE)
            hashes[batch] = self._hash_ranges(
                starts[batch], ends[batch] - starts[batch]
            )
        return hashes

    def _hash_ranges(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        hashes = mix64(self.octets[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.astype(np.uint64) * GOLDEN_GAMMA
        long_ranges = np.flatnonzero(sizes > 8)
        chunk_counts = (sizes[long_ranges] - 1) // 8
        offsets = 8 * concat_ranges(1, chunk_counts)
        range_ids = np.repeat(long_ranges, chunk_counts)
        chunks = (
            self.octets[starts[range_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(sizes[range_ids] - offsets, 8)]
        )
        chunks = mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_ranges] += np.add.reduceat(
            chunks, sizes_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the byte ranges removed. Ranges must be sorted and disjoint."""
        bounds = np.column_stack([starts, ends]).ravel()
        run_lengths = np.diff(bounds, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        keep_mask[self.offsets[1:] - 1] = False
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(
            sizes_to_offsets(self.sizes) - removed_before, self.data[keep_mask]
        )


class WordIndex:
    """The words of a text buffer, split on ASCII whitespace and numbered across all texts.

    ``starts`` and ``ends`` are byte positions; ``offsets`` holds the index of each text's first
    word.
    """

    def __init__(self, texts: TextBuffer) -> None:
        self.texts = texts
        edges = np.flatnonzero(np.diff(_is_word_byte(texts.data), prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, truncated where its text ends."""
        word_hashes = self.texts.hashes(self.starts, self.ends)
        tail_counts = np.minimum(self.counts, width - 1)
        tail_indices = concat_ranges(self.offsets[1:] - tail_counts, tail_counts)
        text_ends = np.repeat(self.offsets[1:], tail_counts)
        window_sums, terms = np.zeros((2, len(word_hashes)), np.uint64)
        for step, multiplier in enumerate(
            odd_multipliers(min(width, len(word_hashes)))
        ):
            np.multiply(
                word_hashes[step:], multiplier, out=terms[: len(word_hashes) - step]
            )
            terms[tail_indices[tail_indices + step >= text_ends]] = 0
            window_sums += terms
        return mix64(window_sums)

    def distinct_phrases(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode word ranges as distinct single-spaced phrases and their indices."""
        word_mask = _is_word_byte(self.texts.data)
        normalized = np.where(word_mask, self.texts.data, np.uint8(0x20))[
            word_mask | np.roll(word_mask, 1)
        ]
        byte_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        buffer = TextBuffer(to_binary_array(np.array([0, len(normalized)]), normalized))
        return buffer.distinct_slices(byte_offsets[starts], byte_offsets[ends] - 1)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
