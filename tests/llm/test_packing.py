"""Test pieces against direct tokenizer output, and packing against its invariants and lower bound."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pytest

from tenurebook.llm.packing import assemble_sequences, pack_pieces
from tenurebook.llm.packing_plan import (
    fit_pattern_counts,
    generate_exact_fit_patterns,
    plan_packing,
)
from tenurebook.llm.tokenizing import load_tokenizer, tokenize_pieces, tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    edge_case_docs,
    table,
    to_multiset,
    with_conflicting_columns,
)


def count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in to_multiset(
        packed_df, "sequence_id", "offset", "length"
    ).elements():
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, name):
    docs = edge_case_docs(
        "It's ΟΔΟΣ İ,\x1cx y\u0085z é ́ 12<|endoftext|>3 " + "q" * 99
    )
    docs += [
        (1, ". , A. J\u030c, It'S. 'Ll, <|ENDOFTEXT|> X<|endoftext|>. é. a.. a,b.")
    ]
    docs += [(n, "a " * n) for n in (98, 99, 100)]
    tokenizer = load_tokenizer(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 100)):
            piece_tokens = token_ids[start : start + 100]
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    pieces_df = tokenize_pieces(
        make_docs_df(spark, docs), tokenizer_path(name), 100, end_id=0
    )
    assert to_multiset(pieces_df, "*") == expected


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    target_counts = np.append(0, np.random.default_rng(0).integers(0, 500, 40)).astype(
        float
    )
    patterns = generate_exact_fit_patterns(40)
    pattern_counts = fit_pattern_counts(patterns, target_counts)
    fitted_counts = np.bincount(patterns.ravel(), np.repeat(pattern_counts, 3))
    neg_gradient = (np.arange(41) / 41 * (target_counts - fitted_counts))[patterns].sum(
        axis=1
    )
    assert pattern_counts.min() >= 0 and (patterns.sum(axis=1) == 40).all()
    assert (
        neg_gradient.max() < 0.01
        and np.abs(neg_gradient[pattern_counts > 0]).max() < 0.01
    )


@pytest.mark.parametrize(
    ("capacity", "scale"), [(2048, 1), (2048, 10**7), (1001, 50), (7, 1)]
)
def test_plan_covers_histogram_with_near_optimal_sequence_count(capacity, scale):
    samples = np.random.default_rng(0).lognormal(np.log(capacity / 4), 0.8, 3000)
    histogram = Counter(np.clip(samples.astype(int), 1, capacity).tolist())
    histogram = {length: count * scale for length, count in histogram.items()}
    plan = plan_packing(histogram, capacity)
    packed_counts = Counter()
    for layout, num_sequences in plan.items():
        assert 0 < sum(layout) <= capacity
        for length in layout:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram
    assert plan.total() <= 1.005 * ceil(
        sum(n * count for n, count in packed_counts.items()) / capacity
    )


def test_packing_handles_duplicates_skew_and_zero_or_null_lengths(spark):
    rng = random.Random(0)
    lengths = [1] * 500 + [64] * 20 + [rng.randint(1, 40) for _ in range(400)]
    pieces_df = table(
        spark, [(n,) for n in [*lengths, 0, None]], "length long"
    ).repartition(5)
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    assert count_sequences(packed_df.filter("length > 0"), 64) == ceil(
        sum(lengths) / 64
    )
    assert to_multiset(packed_df, "length") == to_multiset(pieces_df, "length")
    assert set(to_multiset(packed_df.filter("sequence_id IS NULL"), "length")) == {
        (0,),
        (None,),
    }
    assert_conflicting_columns_preserved(packed_df)
    with pytest.raises(ValueError, match="from 1 to 63"):
        pack_pieces(pieces_df, 63)


@pytest.mark.parametrize("count", [0, 30])
def test_pieces_round_trip_through_assembled_sequences(spark, count):
    docs_df = make_docs_df(spark, [(n, f"text {n} " * n) for n in range(count)])
    pieces_df = tokenize_pieces(
        docs_df, tokenizer_path("word_bpe_49k.json"), 32, end_id=0
    )
    actual = Counter(
        (
            piece.doc_id,
            bytes(row.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for row in assemble_sequences(pack_pieces(pieces_df, 32)).collect()
        for piece in row.pieces
    )
    assert actual == to_multiset(pieces_df, "doc_id", "token_ids")
