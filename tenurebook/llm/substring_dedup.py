"""Remove passages that appear in an earlier document, using fixed-size blocks as anchors.

Documents are split into blocks of half the minimum passage length, so each copy contains a whole
block of its original (Bentley and McIlroy, "Data compression using long common strings").

1. **Probe.** Blocks are indexed by hash, and the index is probed with the block-length window at
   every word. False positives only cost extra work.
2. **Extend.** Hits are grouped by anchor, along with their context words. Each hit is extended left
   and right as far as it matches an earlier document byte for byte. All hits of an anchor are
   extended together by grouping, so a block shared by a million documents generates no pairs.
   A hot anchor, with too many hits for one task, is partitioned by the extended passage instead.
3. **Merge.** A hit only needs extending until it overlaps the next block of its original, which
   another hit covers. Overlapping hits are merged into maximal repeats and removed.
"""

from collections.abc import Generator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenurebook.llm.arrays import (
    Spans,
    factorize_hashes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from tenurebook.llm.shards import SHARD_BYTES, Lookup, LookupRequest, run_on_shards
from tenurebook.llm.texts import TextBuffer, WordIndex

# Index probe results. CROWDED is a hit on a hot key.
MISS, HIT, CROWDED = 0, 1, 2

# The lowest bit of "marks" flags a block key. The other bits store the bit length of its count.
PROBE_SCHEMA = pa.schema({"key": pa.uint32(), "marks": pa.uint8()})
PROBE_RESULT_SCHEMA = pa.schema({"found": pa.uint8()})
HIT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "before": pa.int16(), "context": pa.binary()}
)
EXTENT_SCHEMA = pa.schema({"to_left": pa.int16(), "to_right": pa.int16()})
RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long,"
    " spans array<struct<start: long, end: long>>"
)


class _Hits(NamedTuple):
    """Each hit's first word index, its anchor hash and whether that anchor is a hot key."""

    words: np.ndarray
    anchors: np.ndarray
    crowded: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove each run of ``min_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row:
    ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and the removed
    ``spans`` as zero-based, end-exclusive word indices. Whitespace after a span is also removed.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are excluded
    from matching and left unchanged. Rows that share an id, including duplicate rows, are not
    deduplicated against each other. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= min_words < 1 << 15:
        raise ValueError("min_words must be from 1 to 32767")
    # Below this count, an anchor's hits fit in less than half a shard.
    hot_key_threshold = max(shard_bytes // (40 * min_words), 2)
    lookups = [
        Lookup(
            PROBE_SCHEMA, partial(_probe_index, hot_key_threshold), PROBE_RESULT_SCHEMA
        ),
        Lookup(HIT_SCHEMA, partial(_extend_hits, min_words), EXTENT_SCHEMA),
    ]
    deduped_df = run_on_shards(
        docs,
        partial(_deduplicate_shard, min_words),
        lookups,
        RESULT_SCHEMA,
        shard_bytes,
    )
    return deduped_df.withColumn("text", col("text").cast("string"))


def _deduplicate_shard(
    min_words: int, docs: pa.Table
) -> Generator[LookupRequest | pa.Table, pa.Table, None]:
    """Run the probe, extend and merge steps for one shard. ``docs`` must be sorted by id."""
    words = WordIndex(TextBuffer(docs["text"]))
    block_size = (min_words + 1) // 2
    is_eligible = docs["doc_id"].is_valid().to_numpy() & (words.counts >= min_words)
    hits = yield from _find_hits(words, is_eligible, block_size)
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    repeats = yield from _find_maximal_repeats(
        words, hits, doc_ids, block_size, min_words
    )

    text_ends = words.texts.offsets[repeats.lists + 1] - 1
    next_starts = np.append(words.starts, len(words.texts.data))[repeats.ends]
    remaining = words.texts.without(
        words.starts[repeats.starts], np.minimum(next_starts, text_ends)
    )
    yield pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": remaining,
            "n_words": words.counts,
            "n_removed": repeats.sizes(),
            "spans": repeats.to_arrow(),
        }
    )


def _find_hits(
    words: WordIndex, is_eligible: np.ndarray, block_size: int
) -> Generator[LookupRequest, pa.Table, _Hits]:
    """Find the windows that match an indexed block, including the matched blocks themselves."""
    counts = np.where(is_eligible, words.counts - block_size + 1, 0)
    keys, key_ids = factorize_hashes(
        words.window_hashes(block_size)[concat_ranges(words.offsets[:-1], counts)]
    )
    probe_offsets = sizes_to_offsets(counts)
    block_counts = -(-counts // block_size)
    block_starts = np.repeat(
        probe_offsets[:-1], block_counts
    ) + block_size * concat_ranges(0, block_counts)
    metadata = (
        np.frexp(np.bincount(key_ids).astype(np.float32))[1].astype(np.uint8) << 1
    )
    metadata[key_ids[block_starts]] |= 1
    response = yield LookupRequest(
        keys, pa.table([keys.astype(np.uint32), metadata], schema=PROBE_SCHEMA)
    )

    key_status = response["found"].to_numpy()
    matches = np.flatnonzero((key_status != MISS)[key_ids])
    text_indices = np.searchsorted(probe_offsets, matches, "right") - 1
    hit_starts = words.offsets[text_indices] + matches - probe_offsets[text_indices]
    return _Hits(
        hit_starts, keys[key_ids[matches]], key_status[key_ids[matches]] == CROWDED
    )


def _probe_index(crowd: int, probes: pa.Table) -> pa.Table:
    """Index a bucket's blocks and report which probes match one, excluding self-matches."""
    keys = probes["key"].to_numpy()
    metadata = probes["marks"].to_numpy()
    block_ids = (
        pc.index_in(keys, pa.array(keys[metadata & 1 > 0])).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(block_ids >= 0)
    min_counts = np.bincount(block_ids[matches], np.ldexp(0.5, metadata[matches] >> 1))[
        block_ids[matches]
    ]
    status = np.full(len(keys), MISS, np.uint8)
    status[matches] = np.select(
        [min_counts > crowd, min_counts > 1], [CROWDED, HIT], MISS
    )
    return pa.table([status], schema=PROBE_RESULT_SCHEMA)


def _find_maximal_repeats(
    words: WordIndex, hits: _Hits, doc_ids: np.ndarray, block_size: int, min_words: int
) -> Generator[LookupRequest, pa.Table, Spans]:
    """Extend a shard's hits to maximal repeats, sending only the earliest of identical hits."""
    text_indices = words.text_of(hits.words)
    before = np.minimum(
        hits.words - words.offsets[text_indices], min_words - block_size
    )
    after = np.minimum(words.offsets[text_indices + 1] - hits.words, min_words)
    fanout = np.where(hits.crowded, before + after - min_words + 1, 1)
    hit_starts, partition_keys, is_hot, hit_doc_ids = (
        column.repeat(fanout) for column in (*hits, doc_ids[text_indices])
    )
    before = before.repeat(fanout) - concat_ranges(0, fanout)
    after = np.where(is_hot, min_words - before, after.repeat(fanout))

    contexts, context_ids = words.distinct_phrases(
        hit_starts - before, hit_starts + after
    )
    _, first_indices, inverse = np.unique(
        context_ids * min_words + before, return_index=True, return_inverse=True
    )
    contexts = contexts.cast(pa.binary()).take(context_ids[first_indices])
    partition_keys = partition_keys[first_indices]
    passages = TextBuffer(contexts.filter(is_hot[first_indices]))
    partition_keys[is_hot[first_indices]] = mix64(
        passages.hashes(passages.offsets[:-1], passages.offsets[1:])
    )
    extents = yield LookupRequest(
        partition_keys,
        pa.table(
            [hit_doc_ids[first_indices], before[first_indices], contexts],
            schema=HIT_SCHEMA,
        ),
    )

    is_local_duplicate = hit_doc_ids > hit_doc_ids[first_indices][inverse]
    starts = hit_starts - np.where(
        is_local_duplicate, before, extents["to_left"].to_numpy()[inverse]
    )
    ends = hit_starts + np.where(
        is_local_duplicate, after, extents["to_right"].to_numpy()[inverse]
    )
    return Spans(starts[ends > starts], ends[ends > starts], words.offsets)


def _extend_hits(min_words: int, hits: pa.Table) -> pa.Table:
    """Count each hit's repeated words on either side of its anchor's start, or 0 if too few.

    Each iteration extends the anchor one more word to the left, and far enough right to span
    ``min_words``. Hits are grouped by that passage, and those after the group's earliest document
    are duplicates.
    """
    words = WordIndex(TextBuffer(hits["context"]))
    doc_ids = hits["doc_id"].to_numpy()
    before = hits["before"].to_numpy()
    anchor_starts = words.offsets[:-1] + before
    to_left, to_right = np.zeros((2, len(doc_ids)), np.int16)
    for left in range(before.max() + 1):
        right = min_words - left
        candidates = np.flatnonzero((before >= left) & (words.counts - before >= right))
        passages, passage_ids = words.texts.distinct_slices(
            words.starts[anchor_starts[candidates] - left],
            words.ends[anchor_starts[candidates] + right - 1],
        )
        min_doc_ids = np.full(len(passages), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, passage_ids, doc_ids[candidates])
        repeats = candidates[doc_ids[candidates] > min_doc_ids[passage_ids]]
        to_left[repeats] = left
        to_right[repeats] = np.maximum(to_right[repeats], right)
    return pa.table([to_left, to_right], schema=EXTENT_SCHEMA)
