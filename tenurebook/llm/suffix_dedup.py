"""Remove every occurrence of long repeated byte strings, using suffix arrays.

A suffix array finds the repeats within the text it was built on (Lee et al., "Deduplicating
training data makes language models better", 2022). To avoid a corpus-wide array, the text is
partitioned by content so that all copies of a window end up in the same bounded suffix array:

1. **Count minimizers.** Of any 32 consecutive short strings, the one with the smallest hash is the
   minimizer (or landmark). A window containing a minimizer that occurs only once in the corpus
   can't be a repeat.
2. **Partition.** Every other window is keyed by its smallest minimizer, and adjacent windows with
   the same partition key are shuffled as one segment. To avoid skew, very frequent minimizers are
   skipped, and a window with none left is keyed by its own hash.
3. **Sort.** Identical segments are counted, and each array is built by induced sorting over the
   distinct segments. Suffixes whose common prefix spans a window are copies of that window.

Hashes are only used for partitioning. Every repeat is verified on the actual bytes.
"""

from collections.abc import Callable, Generator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenurebook.llm.arrays import (
    GOLDEN_GAMMA,
    Spans,
    to_binary_array,
    factorize_hashes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from tenurebook.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from tenurebook.llm.shards import SHARD_BYTES, Lookup, LookupRequest, run_on_shards
from tenurebook.llm.texts import TextBuffer, flatten_to_bytes

LANDMARK_BYTES = 32
LANDMARK_CHOICE = 32
BLOCK_POSITIONS = 1 << 15
# Bytes of text per suffix array, small enough for the sort to run mostly in the CPU cache.
ARRAY_BYTES = 1 << 19
# Sentinel partition keys: the window can't repeat, or it is partitioned by its own hash.
UNIQUE = np.uint32(0)
ALONE = np.uint32(0xFFFFFFFF)
# Corpus-wide frequency classes of a minimizer. CROWDED marks a hot key.
ONCE, REPEATED, CROWDED = 0, 1, 2

LANDMARK_SCHEMA = pa.schema({"key": pa.uint32(), "occurrences": pa.uint32()})
FREQUENCY_SCHEMA = pa.schema({"frequency": pa.uint8()})
SEGMENT_SCHEMA = pa.schema(
    {"route": pa.uint32(), "segment": pa.binary(), "copies": pa.uint8()}
)
REPEAT_FLAG_SCHEMA = pa.schema({"starts_repeat": pa.binary()})
RESULT_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long,"
    " spans array<struct<start: long, end: long>>"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove each substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in one document.
    Matches never cross documents. Returns one row per input row: ``doc_id``, the ``kept`` bytes
    (removal may split a multi-byte character), the original ``n_bytes``, ``n_removed``, and the
    maximal removed ``spans`` as zero-based, end-exclusive byte offsets.

    Null text is treated as empty, and texts are never truncated. Ids don't affect matching, so they
    may be null or shared, and duplicate rows count as copies of each other. Other columns are
    ignored, and empty input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    # This limits the segments around one minimizer to a quarter of a shard.
    hot_key_threshold = max(shard_bytes // (8 * min_bytes), 2)
    lookups = [
        Lookup(
            LANDMARK_SCHEMA,
            partial(_count_landmarks, hot_key_threshold),
            FREQUENCY_SCHEMA,
        ),
        Lookup(SEGMENT_SCHEMA, partial(_flag_repeats, min_bytes), REPEAT_FLAG_SCHEMA),
    ]
    return run_on_shards(
        docs,
        partial(_deduplicate_shard, min_bytes),
        lookups,
        RESULT_SCHEMA,
        shard_bytes,
    )


def _deduplicate_shard(
    window: int, docs: pa.Table
) -> Generator[LookupRequest | pa.Table, pa.Table, None]:
    """Look up a shard's segments in their suffix arrays and remove the repeated spans."""
    texts = TextBuffer(docs["text"])
    segment_starts, window_counts, partition_keys = yield from _build_segments(
        texts, window
    )
    segments, segment_ids = texts.distinct_slices(
        segment_starts, segment_starts + window_counts + window - 1
    )
    _, first_indices, copies = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    keys = partition_keys[first_indices].astype(np.uint64)
    needs_hash = keys == ALONE
    keys[needs_hash] = texts.hashes(
        segment_starts[first_indices[needs_hash]],
        segment_starts[first_indices[needs_hash]] + window,
    )
    columns = [
        keys.astype(np.uint32),
        segments.cast(pa.binary()),
        np.minimum(copies, 2),
    ]
    response = yield LookupRequest(
        mix64(keys), pa.table(columns, schema=SEGMENT_SCHEMA)
    )

    flags, flag_offsets = flatten_to_bytes(response["starts_repeat"])
    edges = np.flatnonzero(np.diff(flags.view(bool), prepend=False))
    run_offsets = np.searchsorted(edges[0::2], flag_offsets)
    runs_per_segment = np.diff(run_offsets)[segment_ids]
    runs = concat_ranges(run_offsets[segment_ids], runs_per_segment)
    shifts = np.repeat(segment_starts - flag_offsets[segment_ids], runs_per_segment)
    starts = edges[0::2][runs] + shifts
    ends = edges[1::2][runs] + shifts + window - 1
    repeats = Spans(starts, ends, texts.offsets)
    yield pa.table(
        {
            "doc_id": docs["doc_id"],
            "kept": texts.without(repeats.starts, repeats.ends),
            "n_bytes": texts.sizes,
            "n_removed": repeats.sizes(),
            "spans": repeats.to_arrow(),
        }
    )


def _build_segments(
    texts: TextBuffer, window: int
) -> Generator[LookupRequest, pa.Table, tuple[np.ndarray, ...]]:
    """Return the start offset, window count and partition key of each segment.

    A window's partition key depends only on its content and the corpus-wide minimizer counts.
    """
    width = min(LANDMARK_BYTES, max(window // 24, 1) * 8)
    n_candidates = min(LANDMARK_CHOICE, (window - width) // 2 + 1)
    span = width + n_candidates - 1
    get_hashes = partial(_hash_byte_windows, texts, width)
    starts, lengths, minimizers = _sliding_minimum(
        get_hashes, len(texts.data) - span + 1, n_candidates
    )
    keys, key_ids = factorize_hashes(mix64(minimizers))
    # One occurrence is the minimum for at most n_candidates positions, so longer runs hold several.
    occurrences = np.bincount(key_ids, -(-lengths // n_candidates)).astype(np.uint32)
    columns = [keys.astype(np.uint32), occurrences]
    response = yield LookupRequest(keys, pa.table(columns, schema=LANDMARK_SCHEMA))

    default_keys = np.clip((keys >> 16).astype(np.uint32), UNIQUE + 1, ALONE - 1)
    resolved_keys = np.choose(
        response["frequency"].to_numpy(), [UNIQUE, default_keys, ALONE]
    )
    run_keys = resolved_keys[key_ids]
    tail_sizes = np.minimum(texts.sizes + 1, span)
    within_text = np.ones(len(texts.data), bool)
    within_text[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False

    def get_partition_keys(start: int, end: int) -> np.ndarray:
        runs = slice(
            max(starts.searchsorted(start, "right") - 1, 0), starts.searchsorted(end)
        )
        run_lengths = np.diff(np.maximum(starts[runs], start), append=end)
        return np.where(
            within_text[start:end], run_keys[runs].repeat(run_lengths), UNIQUE
        )

    n_windows = len(texts.data) - window + 1
    segment_starts, window_counts, partition_keys = _sliding_minimum(
        get_partition_keys, n_windows, window - span + 1
    )
    is_grouped = (partition_keys != UNIQUE) & (partition_keys != ALONE)
    singleton_starts = concat_ranges(
        segment_starts[partition_keys == ALONE], window_counts[partition_keys == ALONE]
    )
    return (
        np.append(segment_starts[is_grouped], singleton_starts),
        np.append(window_counts[is_grouped], np.ones_like(singleton_starts)),
        np.append(partition_keys[is_grouped], np.full(len(singleton_starts), ALONE)),
    )


def _hash_byte_windows(
    texts: TextBuffer, width: int, start: int, end: int
) -> np.ndarray:
    """Hash the ``width`` bytes at each position in a range. ``width`` must be a multiple of 8."""
    octets = texts.octets[start : end + width - 8] * GOLDEN_GAMMA
    octets ^= octets >> 32
    hashes = octets[: end - start] * GOLDEN_GAMMA
    for step in range(8, width, 8):
        hashes += octets[step : step + end - start]
        hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minimum(
    get_values: Callable[[int, int], np.ndarray], size: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sliding minimum over ``width`` values as run starts, lengths and values."""
    starts = [np.zeros(0, np.int64)]
    minima = [get_values(0, 0)]
    for block_start in range(0, size, BLOCK_POSITIONS):
        block_minima = get_values(
            block_start, min(block_start + BLOCK_POSITIONS, size) + width - 1
        )
        covered = 1
        while step := min(covered, width - covered):
            block_minima = np.minimum(block_minima[:-step], block_minima[step:])
            covered = covered + step
        changes = run_starts(block_minima)
        starts.append(block_start + changes)
        minima.append(block_minima[changes])
    starts = np.concatenate(starts)
    minima = np.concatenate(minima)
    changes = run_starts(minima)
    return starts[changes], np.diff(starts[changes], append=size), minima[changes]


def _count_landmarks(crowd: int, landmarks: pa.Table) -> pa.Table:
    _, key_ids = factorize_hashes(landmarks["key"].to_numpy().astype(np.uint64) << 32)
    totals = np.bincount(key_ids, landmarks["occurrences"].to_numpy())[key_ids]
    frequency = np.select([totals == 1, totals > crowd], [ONCE, CROWDED], REPEATED)
    return pa.table([frequency], schema=FREQUENCY_SCHEMA)


def _flag_repeats(window: int, received: pa.Table) -> pa.Table:
    """Flag the bytes of each segment that start a repeated window."""
    encoded = received["segment"].combine_chunks().dictionary_encode()
    segments = encoded.dictionary
    segment_ids = encoded.indices.to_numpy()
    data, offsets = flatten_to_bytes(segments)
    sizes = np.diff(offsets)
    copies = np.minimum(np.bincount(segment_ids, received["copies"].to_numpy()), 2)
    # Weight each suffix by its segment's copy count, or by 0 if its window overruns the segment.
    run_lengths = np.column_stack(
        [sizes - (window - 1), np.full(len(sizes), window - 1)]
    )
    weights = np.repeat(
        np.outer(copies, [1, 0]).astype(np.uint8).ravel(), run_lengths.ravel()
    )

    partition_keys = np.empty(len(segments), np.uint32)
    partition_keys[segment_ids] = received["route"].to_numpy()
    flags = weights > 1
    for batch in _batch_segments(partition_keys, copies, sizes):
        positions = concat_ranges(offsets[batch], sizes[batch])
        flags[positions] = _find_repeated_windows(
            data[positions], weights[positions], window
        )
    return pa.table(
        [to_binary_array(offsets, flags).take(segment_ids)], schema=REPEAT_FLAG_SCHEMA
    )


def _batch_segments(
    partition_keys: np.ndarray, copies: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Split segment indices into one batch per suffix array, keeping each partition key together.

    Keys whose segments are all known duplicates are skipped.
    """
    indices = np.flatnonzero(np.isin(partition_keys, partition_keys[copies == 1]))
    indices = indices[np.argsort(partition_keys[indices])]
    key_starts = run_starts(partition_keys[indices])
    byte_offsets = sizes_to_offsets(sizes[indices])[key_starts]
    return np.split(indices, key_starts[run_starts(byte_offsets // ARRAY_BYTES)])[1:]


def _find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, window: int
) -> np.ndarray:
    """Flag positions that start a valid window whose weighted occurrence count exceeds one."""
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    bounds = np.append(group_starts, len(suffix_array))
    occurrences = np.diff(sizes_to_offsets(weights[suffix_array])[bounds])
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = np.repeat(occurrences > 1, np.diff(bounds))
    return is_repeated & (weights > 0)
