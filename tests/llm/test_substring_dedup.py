"""Test anchor-based passage deduplication against a brute-force index of all windows."""

import random
from collections import Counter

import pytest

from tenurebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import passage_rows
from tests.llm.corpus import make_docs_df, edge_case_docs, random_text, split_words


def run_substring_dedup(spark, docs, *dedup_args):
    rows = remove_repeated_passages(make_docs_df(spark, docs), *dedup_args).collect()
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            len(row.spans),
            " ".join(split_words(row.text)),
        )
        for row in rows
    )


def test_handles_all_passage_alignments_and_edge_cases(spark):
    rng = random.Random(0)
    docs = edge_case_docs(random_text(rng, 30))
    for offset in range(14):
        for length in (12, 13, 20):
            passage = random_text(rng, length)
            for prefix_length in (offset, 3):
                variant = passage.replace(" ", rng.choice([" ", "\n", " \t"]))
                docs.append(
                    (
                        len(docs),
                        f"{random_text(rng, prefix_length)} {variant} {random_text(rng, offset % 3)}",
                    )
                )
    assert run_substring_dedup(spark, docs, 13, 1 << 15) == passage_rows(docs, 13)


@pytest.mark.parametrize(("min_words", "vocabulary"), [(1, 900), (4, 7), (13, 2)])
def test_handles_anchors_shared_across_many_contexts(spark, min_words, vocabulary):
    rng = random.Random(1)
    docs = [
        (doc_id, random_text(rng, rng.randrange(40), vocabulary))
        for doc_id in range(-50, 100)
    ]
    assert run_substring_dedup(spark, docs, min_words) == passage_rows(docs, min_words)


def test_handles_duplicate_rows_exceeding_shard_size_and_large_duplicate_cluster(spark):
    text = random_text(random.Random(2), 30)
    docs = [(5, text)] * 300 + [(doc_id, text) for doc_id in range(6, 300)]
    assert run_substring_dedup(spark, docs, 13, 1 << 14) == passage_rows(docs, 13)


def test_splits_skewed_anchor_without_missing_duplicates(spark):
    rng = random.Random(3)
    line = random_text(rng, 10)
    docs = [
        (n, f"{random_text(rng, n % 9, 4)} {line} {random_text(rng, n % 5, 4)}")
        for n in range(400)
    ]
    assert run_substring_dedup(spark, docs, 13, 1 << 13) == passage_rows(docs, 13)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, "a b c"), (2, "x\n\ta b\nc  y\nz a b c")]
    row = (
        remove_repeated_passages(make_docs_df(spark, docs), 3)
        .filter("doc_id = 2")
        .first()
    )
    assert (row.text, [tuple(span) for span in row.spans]) == (
        "x\n\ty\nz ",
        [(1, 4), (6, 9)],
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert run_substring_dedup(spark, docs) == passage_rows(docs, 13)
