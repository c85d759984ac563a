"""Test induced sorting against a naive sort, and byte deduplication against brute-force window counts."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import size

from tenurebook.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from tenurebook.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import repeated_byte_rows
from tests.llm.corpus import make_docs_df, edge_case_docs, random_text, to_multiset


def run_suffix_dedup(spark, docs, *dedup_args):
    deduped_df = remove_repeated_bytes(
        make_docs_df(spark, docs), *dedup_args
    ).withColumn("spans", size("spans"))
    return to_multiset(deduped_df, "doc_id", "n_bytes", "n_removed", "spans", "kept")


def test_suffix_array_and_lcp_match_naive_sort():
    rng = random.Random(0)
    fibonacci = [b"a", b"ab"]
    for _ in range(12):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        b"\0",
        b"\xff" * 50,
        bytes(range(256)),
        bytes(range(256))[::-1],
        *fibonacci,
    ]
    for alphabet_size in (2, 3, 256) * 50:
        texts.append(
            bytes(rng.choices(range(alphabet_size), k=rng.randint(1, 80)))
            * rng.randint(1, 3)
        )
    texts.append(f"{random_text(rng, 2000, 30)} {'ab' * 500}".encode())
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffix_array)
        ]
        assert compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == [
            0,
            *expected_lcp,
        ]
    assert not len(build_suffix_array(np.zeros(0, np.uint8)))


def test_handles_min_length_boundary_overlaps_and_edge_cases(spark):
    rng = random.Random(0)
    docs = edge_case_docs(random_text(rng, 80))
    for length in (199, 200, 201, 450):
        passage = random_text(rng, 100)[:length]
        docs += [
            (length, f"<{passage}>"),
            (-length, f"[{passage}]{random_text(rng, 50)}"),
        ]
    repeated_text = random_text(rng, 50)
    split_text = random_text(rng, 50)
    docs += [
        (1, f"{repeated_text}|{repeated_text}"),
        (2, split_text[:150]),
        (3, split_text[150:]),
        (4, split_text),
    ]
    docs += [(5, "a" * 200), (6, "b" * 201), (7, "éü" * 30_000), (8, "-=" * 101)]
    assert run_suffix_dedup(spark, docs, 200, 1 << 17) == repeated_byte_rows(docs, 200)


@pytest.mark.parametrize("min_bytes", [8, 13, 40])
def test_matches_brute_force_on_binary_alphabet(spark, min_bytes):
    rng = random.Random(1)
    weights = (min_bytes**2, 100)
    docs = [
        (n, "".join(rng.choices("ab", weights, k=rng.randrange(90))))
        for n in range(100)
    ]
    assert run_suffix_dedup(spark, docs, min_bytes) == repeated_byte_rows(
        docs, min_bytes
    )


def test_handles_skewed_passage_shuffled_as_individual_windows(spark):
    rng = random.Random(2)
    passage = random_text(rng, 45)
    docs = [
        (n, f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}")
        for n in range(200)
    ]
    assert run_suffix_dedup(spark, docs, 200, 1 << 14) == repeated_byte_rows(docs, 200)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert run_suffix_dedup(spark, docs) == repeated_byte_rows(docs, 200)
