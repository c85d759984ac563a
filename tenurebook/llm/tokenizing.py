"""Tokenize documents with a ``tokenizers`` file and split the ids into bounded-length chunks."""

import os
import struct
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tenurebook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from tenurebook.llm.tasks import map_texts
from tenurebook.llm.texts import TextBuffer, WordIndex, flatten_to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
# Each worker caches the token ids of up to this many short words (about 100 MB).
MAX_CACHED_WORDS = 680_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 256
SLICE_BYTES = 3 << 20
# Synthetic text to detect whether whitespace, adjacent words or case affect a word's token ids.
PROBE_TEXT = " It's  One\ttext,\n\nof 12 Oddest words.\r\nor\vso\f\xe9 \u0301e <|endoftext|> 3. I, x "


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` under ``TOKENIZER_DIR``, which must exist on every executor."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "give the tokenizer's path, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default to avoid competing with other Spark tasks for cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Each chunk has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (packed little-endian uint32).

    Null or empty text yields only the end id, and long text is never truncated. Every row is
    treated as a document, including duplicate rows and rows with null or duplicate ids. Other
    columns are ignored. Empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenize_batch = partial(_tokenize_and_split, tokenizer_file, max_tokens, end_id)
    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        tokenize_batch,
        PIECE_SCHEMA,
        SLICE_BYTES,
    )


def _tokenize_and_split(
    path: str, max_tokens: int, end_id: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    offsets, ids = _get_encoder(path).encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_idx = parent_indices(sizes_to_offsets(chunk_counts))
    chunk_idx = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_idx] - chunk_idx * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_tokens,
            "length": chunk_lengths,
            "token_ids": to_binary_array(sizes_to_offsets(chunk_lengths), ids),
        }
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so doesn't change the output.

    Caching applies to tokenizers that drop whitespace, lowercase and split on punctuation, as
    detected with ``PROBE_TEXT``. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._split_plain_word = tokenizer.model.tokenize
        self._remembered: dict[bytes, bytes] = {}
        probe_ids = self._encode_by_words(pa.array([PROBE_TEXT]))[1]
        self._words_suffice = probe_ids.tolist() == self._encode(PROBE_TEXT).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flat array of token ids they index into."""
        if self._words_suffice:
            return self._encode_by_words(texts)
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        id_lists = [
            self._encode(text.decode(errors="replace")).ids for text in raw_texts
        ]
        return sizes_to_offsets(list(map(len, id_lists))), np.fromiter(
            chain(*id_lists), TOKEN_ID_DTYPE
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffer = TextBuffer(texts)
        starts, ends = _normalize_words(buffer)
        distinct_words, inverse_indices = buffer.distinct_slices(starts, ends)
        word_bytes = distinct_words.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        data, offsets = flatten_to_bytes(self._ids_of(word_bytes).take(inverse_indices))
        first_word_indices = np.searchsorted(starts, buffer.offsets)
        return offsets[first_word_indices] // TOKEN_ID_DTYPE.itemsize, data.view(
            TOKEN_ID_DTYPE
        )

    def _ids_of(self, words: np.ndarray) -> pa.Array:
        encoded_words = list(map(self._remembered.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded_words) if ids is None]
        for idx, ids in zip(cache_misses, self._encode_words(words[cache_misses])):
            encoded_words[idx] = ids
            has_capacity = len(self._remembered) < MAX_CACHED_WORDS
            if has_capacity and len(words[idx]) <= MAX_CACHED_WORD_BYTES:
                self._remembered[words[idx]] = ids
        return pa.array(encoded_words, pa.large_binary())

    def _encode_words(self, words: np.ndarray) -> Iterator[bytes]:
        """Yield each word's packed token ids, skipping slow normalization for words of only a-z."""
        fast_path_mask = np.array(
            [word.isalpha() and word.islower() for word in words], bool
        )
        slow_path_ids = iter(self._encode_in_full(words[~fast_path_mask]))
        for word, use_fast_path in zip(words, fast_path_mask.tolist()):
            if use_fast_path:
                ids = [token.id for token in self._split_plain_word(word.decode())]
                yield struct.pack(f"<{len(ids)}I", *ids)
            else:
                yield next(slow_path_ids)

    def _encode_in_full(self, words: np.ndarray) -> np.ndarray:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + WORDS_PER_CALL]
            ]
            encoding = self._encode(batch, is_pretokenized=True)
            ids += encoding.ids
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        return to_binary_array(
            sizes_to_offsets(counts), np.array(ids, TOKEN_ID_DTYPE)
        ).to_numpy(zero_copy_only=False)


def _normalize_words(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Normalize words so sentence position doesn't affect them, and return their byte ranges.

    Lowercases each leading ASCII capital in ``buffer`` in place, and splits a trailing comma or
    period after an ASCII letter into its own word. This reduces distinct words by a third.
    """
    words, data = WordIndex(buffer), buffer.data
    uppercase_offsets = words.starts[data[words.starts] - np.uint8(ord("A")) < 26]
    # A combining mark may compose with a lowercase letter but not with its uppercase form.
    data[uppercase_offsets[data[uppercase_offsets + 1] < 0x80]] += ord("a") - ord("A")
    last_bytes = data[words.ends - 1]
    split_indices = np.flatnonzero((last_bytes == ord(".")) | (last_bytes == ord(",")))
    split_indices = split_indices[
        data[words.ends[split_indices] - 2] - np.uint8(ord("a")) < 26
    ]
    split_offsets = words.ends[split_indices] - 1
    return np.insert(words.starts, split_indices + 1, split_offsets), np.insert(
        words.ends, split_indices, split_offsets
    )


@cache
def _get_encoder(path: str) -> _CachingEncoder:
    """Return the worker's shared encoder, so its word cache is reused across tasks."""
    return _CachingEncoder(path)
