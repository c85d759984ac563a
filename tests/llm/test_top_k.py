"""Test bit-sliced top-k search against brute-force inner products."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tenurebook.llm.bit_slices import SlicedBlock
from tenurebook.llm.top_k import build_index, quantise, search
from tests.llm.corpus import table, to_multiset, with_conflicting_columns

COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(rows, queries, k):
    expected = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            expected[query_id, rank, vec_id, -neg_score] += 1
    return expected


def make_quantised_df(spark, rows):
    return quantise(
        with_conflicting_columns(
            table(spark, rows, "vec_id long, embedding array<double>")
        )
    )


@pytest.mark.parametrize(
    ("size", "spread"), [(1, 5), (64, 1), (130, 200), (70, 2**29), (9, 0)]
)
def test_single_block_matches_brute_force(size, spread):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size)
    vectors = rng.integers(-spread, spread + 1, (size, 7))
    actual = np.hstack(list(SlicedBlock.of(ids, vectors).top(ids, vectors, 5)))
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows, 5)
    ]
    assert sorted(zip(ids[actual[0]], actual[1], actual[2])) == sorted(expected)


def test_multi_block_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = random.Random(0)
    valid_rows = [
        (n, tuple(rng.uniform(-1, 1) for _ in range(6))) for n in range(-50, 200)
    ]
    valid_rows += [(n, (0.9,) * 6) for n in range(200, 320)]
    valid_rows += [
        valid_rows[0],
        (10, (1.0, -1.0)),
        (400, ()),
        (410, (0.0,) * 6),
        (420, (1e4,) * 9),
    ]
    invalid_rows = [(None, (1.0,)), (500, None), (510, (1.0, None)), (520, (math.nan,))]
    invalid_rows += [(530, (math.inf,)), (540, (-math.inf,)), (550, (1e30,))]
    vectors_df = make_quantised_df(spark, valid_rows + invalid_rows)
    result_df = search(
        build_index(vectors_df, 70), vectors_df.filter("vec_id % 10 = 0"), 5, 100, 10
    )
    quantised_rows = [
        (n, tuple(math.floor(256 * x) for x in vector)) for n, vector in valid_rows
    ]
    queries = {row for row in quantised_rows if row[0] % 10 == 0}
    assert to_multiset(result_df, *COLUMNS) == brute_force_top_k(
        quantised_rows, queries, 5
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors_df = make_quantised_df(spark, [(n, (0.5,)) for n in range(count)])
    assert search(build_index(vectors_df), vectors_df, 5).count() == count * max(
        count - 1, 0
    )
