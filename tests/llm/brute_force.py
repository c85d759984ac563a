"""Brute-force reference implementations of the exact operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import Docs, ascii_lower, split_words


def sliding_windows(sequence, width):
    return [
        (i, tuple(sequence[i : i + width])) for i in range(len(sequence) - width + 1)
    ]


def count_runs(positions: set[int]) -> int:
    return sum(position - 1 not in positions for position in positions)


def near_duplicate_rows(docs: Docs, width: int, threshold_pct: int) -> Counter:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` using all-pairs Jaccard."""
    shingle_sets = []
    for _, text in docs:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {ngram for _, ngram in sliding_windows(words, min(width, len(words)))}
            if words
            else set()
        )
    components = {i: {i} for i, (doc_id, _) in enumerate(docs) if doc_id is not None}
    for a, b in combinations(components, 2):
        sizes = len(shingle_sets[a]), len(shingle_sets[b])
        if (
            components[a] is not components[b]
            and 100 * min(sizes) >= threshold_pct * max(sizes) > 0
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= threshold_pct * (
                sum(sizes) - intersection_size
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    rows = Counter()
    for i, (doc_id, _) in enumerate(docs):
        component_id = min(
            (docs[member][0] for member in components.get(i, ())), default=None
        )
        rows[doc_id, len(shingle_sets[i]), component_id, doc_id == component_id] += 1
    return rows


def contamination_rows(docs: Docs, benchmark_items: Docs, width: int) -> Counter:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the matched benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for _, ngram in sliding_windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    rows = Counter()
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in widths:
            for i, ngram in sliding_windows(words, size):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_ids - {None})),
        ] += 1
    return rows


def passage_rows(docs: Docs, width: int) -> Counter:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the span count and the remaining words."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for _, ngram in sliding_windows(split_words(text), width):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    rows = Counter()
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for i, ngram in sliding_windows(words, width):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed.update(range(i, i + width))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        rows[doc_id, len(words), len(removed), count_runs(removed), remaining_text] += 1
    return rows


def repeated_byte_rows(docs: Docs, width: int) -> Counter:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the span count and the remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]

    def hash_windows(data):
        return (hash(data[i : i + width]) for i in range(len(data) - width + 1))

    hash_counts = Counter(
        window_hash for _, data in encoded for window_hash in hash_windows(data)
    )
    rows = Counter()
    for doc_id, data in encoded:
        removed = bytearray(len(data))
        for i, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                removed[i : i + width] = b"\1" * width
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        rows[
            doc_id,
            len(data),
            sum(removed),
            (b"\0" + removed).count(b"\0\1"),
            remaining_bytes,
        ] += 1
    return rows


def line_rows(docs: Docs, min_lines: int, long_line_chars: int) -> Counter:
    """Return ``doc_id``, ``n_removed``, the number of removed runs and the remaining text."""
    seen, results = set(), {}
    for doc_id, text in sorted({doc for doc in docs if None not in doc}):
        lines = []
        for line in text.split("\n"):
            if lines and not split_words(line):
                lines[-1] += f"\n{line}"
            else:
                lines.append(line)
        keys, removed = [line.strip(" \t\n\v\f\r") for line in lines], set()
        for i, key in enumerate(keys):
            for width in {min_lines, 1} if len(key) >= long_line_chars else {min_lines}:
                run = tuple(keys[i : i + width])
                if key and len(run) == width:
                    if run in seen:
                        removed.update(range(i, i + width))
                    seen.add(run)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(removed),
            count_runs(removed),
            remaining_text,
        )
    return Counter(
        results.get((doc_id, text), (doc_id, 0, 0, text)) for doc_id, text in docs
    )
