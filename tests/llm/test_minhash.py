"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from tenurebook.llm.minhash import (
    _explode_buckets,
    drop_near_duplicates,
    find_near_duplicates,
)
from tenurebook.llm.shingles import (
    HASHES_PER_COLLECTION,
    SimilarityConfig,
    count_holders,
)
from tests.llm.brute_force import near_duplicate_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    to_multiset,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_applies_exact_threshold_and_handles_edge_cases(spark):
    rng = random.Random(0)
    words = random_text(rng, 102, 10**9).split()
    docs = edge_case_docs(random_text(rng, 30))
    docs += [
        (n, " ".join(words[: num_shingles + 2]))
        for n, num_shingles in enumerate((100, 85, 72))
    ]
    docs += [
        (10, "One Two"),
        (11, "one\ntwo"),
        (12, "one"),
        (13, "É"),
        (14, "é"),
        (15, ""),
    ]
    result_df = find_near_duplicates(
        make_docs_df(spark, docs), SimilarityConfig(3, 0.85)
    )
    assert to_multiset(result_df, *COLUMNS) == near_duplicate_rows(docs, 3, 85)
    assert to_multiset(result_df.filter("doc_id IN (1, 2)"), "component_id") == {
        (0,): 1,
        (2,): 1,
    }
    assert_conflicting_columns_preserved(result_df)


def test_finds_transitive_and_sparse_clusters_across_blocks(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 120)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    texts += [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(120)]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(40)]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = find_near_duplicates(make_docs_df(spark, docs), block_nodes=12)
    assert to_multiset(result_df, *COLUMNS) == near_duplicate_rows(docs, 5, 80)


def test_avoids_broadcast_even_for_small_tables(spark, configure, written_plans):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    rng = random.Random(3)
    original = random_text(rng, 120)
    docs = [(n, apply_random_edits(rng, original, rng.randrange(6))) for n in range(60)]
    result_df = find_near_duplicates(make_docs_df(spark, docs), block_nodes=12)
    assert to_multiset(result_df, *COLUMNS) == near_duplicate_rows(docs, 5, 80)
    assert any("cell#" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)


def test_shingles_shared_by_near_duplicates_are_emitted_once():
    text = random_text(random.Random(4), 102, 10**9)
    block = pa.table(
        {"node": range(200), "text": [f"{text} end{n}" for n in range(200)]}
    )
    shingle_counts = count_holders(SimilarityConfig(3, 0.85), block).to_pylist()
    assert sorted(row["holders"] for row in shingle_counts) == [1] * 200 + [200] * 100
    assert sorted(row["node"] for row in shingle_counts if row["holders"] == 1) == list(
        range(200)
    )


def test_near_duplicate_cluster_appears_once_per_bucket(spark):
    half_keys = [[key for key in range(24) if key != node % 24] for node in range(100)]
    nodes_df = spark.createDataFrame(
        [(7, node_keys) for node_keys in half_keys], ["root", "shared_halves"]
    )
    entries = to_multiset(_explode_buckets(nodes_df, ["root"]), "root", "bucket")
    assert list(entries.values()) == [1] * 276


def test_keeps_one_row_per_cluster_despite_duplicate_rows(spark):
    text = random_text(random.Random(2), 100)
    docs_df = make_docs_df(
        spark, [(1, text), (1, text), (2, f"{text} more"), (3, None), (None, text)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == {
        (1, text): 1,
        (3, None): 1,
        (None, text): 1,
    }


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_tensored_lsh_uses_fewer_minhashes_than_tables():
    num_collections = SimilarityConfig(threshold=0.8).collections
    assert (
        num_collections * HASHES_PER_COLLECTION,
        num_collections * (num_collections - 1) // 2,
    ) == (72, 276)
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=0)
