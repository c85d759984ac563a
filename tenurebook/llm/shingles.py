"""Task-level word shingling: compute MinHash signatures and verify candidates in a bounded cell."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tenurebook.llm.arrays import (
    to_list_array,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from tenurebook.llm.texts import TextBuffer, WordIndex

HASHES_PER_COLLECTION = 3
SIGNATURE_SCHEMA = (
    "doc_id long, version long, n_shingles long, fingerprint binary, halves array<long>"
)
POSTING_SCHEMA = "shingle long, node long, holders long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by Jaccard similarity of word shingle sets.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold collides in no LSH
    table. That probability falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, for comparing without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def collections(self) -> int:
        """The fewest LSH bands that satisfy ``miss_rate`` when a pair must match in two bands."""
        p_match = self.threshold**HASHES_PER_COLLECTION
        miss_rates = (
            (m, (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1))
            for m in count(2)
        )
        return next(m for m, p_miss in miss_rates if p_miss <= self.miss_rate)


def sign(likeness: SimilarityConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each text's shingle set size, 128-bit set fingerprint and MinHash band hashes.

    Each band hash in ``halves`` forms half of an LSH table key.
    """
    offsets, shingles = _hashed_shingle_sets(docs["text"], likeness.shingle_words)
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    bands = np.zeros((likeness.collections, len(starts)), np.uint64)
    permutations = odd_multipliers(len(bands) * HASHES_PER_COLLECTION).reshape(
        len(bands), -1
    )
    for band, multipliers in zip(bands, permutations):
        for multiplier in multipliers:
            band[:] = mix64(band + np.minimum.reduceat(shingles * multiplier, starts))
    fingerprints = [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "version": docs["version"],
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "halves": to_list_array(
                sizes_to_offsets(non_empty * len(bands)), bands.T.ravel().view(np.int64)
            ),
        }
    )


def count_holders(likeness: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Return a block's distinct shingle hashes, each with its document frequency and first node.

    Shared shingles are listed once, so each near duplicate adds only the shingles of its edits.
    """
    offsets, shingles = _hashed_shingle_sets(
        block["text"].combine_chunks(), likeness.shingle_words
    )
    distinct, first_indices, doc_freqs = np.unique(
        shingles, return_index=True, return_counts=True
    )
    nodes = block["node"].take(np.searchsorted(offsets, first_indices, "right") - 1)
    return pa.table(
        {"shingle": distinct.view(np.int64), "node": nodes, "holders": doc_freqs}
    )


def verify_cell(likeness: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Verify a cell's candidate pairs and merge the matches into connected components.

    Rows with the same ``root`` are already connected, and connected rows are never compared, so a
    cluster of near duplicates costs one comparison per row. Matches are verified on the exact
    shingles. The output replaces ``halves`` and ``text`` with ``merged``, the root of the most
    central row in the component.
    """
    cell = cell.sort_by([("centrality", "descending"), ("node", "descending")])
    offsets, shingles = _exact_shingle_sets(
        cell["text"].combine_chunks(), likeness.shingle_words
    )
    bands = pc.list_flatten(cell["halves"]).to_numpy().reshape(len(cell), -1)
    doc_freqs = np.bincount(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(sizes_to_offsets(doc_freqs[shingles] > 1)[offsets])
    numerator, denominator = likeness.ratio

    def filter_by_jaccard(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return candidates[
            denominator * overlap
            >= numerator * (sizes[row] + sizes[candidates] - overlap)
        ]

    roots = cell["root"].to_numpy()
    _, first_indices, root_ids = np.unique(
        roots, return_index=True, return_inverse=True
    )
    components = first_indices[root_ids]
    last_seen_row = np.full(len(doc_freqs), -1)
    for row in range(len(cell) - 1):
        candidates = row + np.flatnonzero(components[row:] != components[row])
        candidates = filter_by_jaccard(
            np.minimum(n_shared[row], n_shared[candidates]), row, candidates
        )
        candidates = candidates[(bands[candidates] == bands[row]).sum(axis=1) >= 2]
        if not len(candidates):
            continue
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        to_merge = components[
            np.append(filter_by_jaccard(overlap, row, candidates), row)
        ]
        components[np.isin(components, to_merge)] = to_merge.min()
    return cell.drop_columns(["halves", "text"]).append_column(
        "merged", pa.array(roots[components])
    )


def _shingle_starts(words: WordIndex, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's first word index and per-text offsets. A short text is one shingle."""
    counts = np.minimum(np.maximum(words.counts - width + 1, 1), words.counts)
    return concat_ranges(words.offsets[:-1], counts), sizes_to_offsets(counts)


def _hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordIndex(TextBuffer(pc.ascii_lower(texts)))
    starts, offsets = _shingle_starts(words, width)
    return _sort_and_deduplicate(offsets, words.window_hashes(width)[starts])


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordIndex(TextBuffer(pc.ascii_lower(texts)))
    starts, offsets = _shingle_starts(words, width)
    ends = starts + np.repeat(np.minimum(words.counts, width), np.diff(offsets))
    _, shingle_ids = words.distinct_phrases(starts, ends)
    return _sort_and_deduplicate(offsets, shingle_ids)


def _sort_and_deduplicate(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in place and return the offsets and values of the deduplicated lists."""
    for start, end in pairwise(offsets):
        values[start:end].sort()
    distinct = np.zeros(len(values) + 1, bool)
    distinct[run_starts(values)] = distinct[offsets] = True
    return sizes_to_offsets(distinct)[offsets], values[distinct[:-1]]
