"""Test the corpus pipeline on known cases. All texts, including the toxic words, are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES, dedup_lines, run
from tenurebook.sources.workspace import save_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    table,
    to_multiset,
)
from tests.llm.test_classifiers import random_toxic_text
from tests.llm.test_packing import count_sequences


@pytest.fixture
def corpus_with(spark, tmp_path):
    def write_corpus(docs, labels, items):
        metadata_columns = {
            "lang": lit("en"),
            "source": lit(None).cast("string"),
            "n_chars": length("text"),
        }
        save_table(
            table(spark, labels, "doc_id long, toxic int"),
            str(tmp_path),
            "labels.parquet",
        )
        save_table(
            table(spark, items, "item_id long, text string"),
            str(tmp_path),
            "benchmark.parquet",
        )
        return save_table(
            make_docs_df(spark, docs).withColumns(metadata_columns),
            str(tmp_path),
            "documents.parquet",
        )

    return write_corpus


def test_each_stage_removes_only_expected_documents(
    spark, corpus_with, tmp_path, out_dir
):
    rng = random.Random(0)
    question = random_text(rng, 12)
    original = random_text(rng, 200)
    footer = "All rights\nreserved"
    docs = [
        (n, random_text(rng, 41) if n % 4 else random_toxic_text(rng))
        for n in range(240)
    ]
    docs += [(300, original), (301, original), (302, f"{original} and more")]
    docs += [(n, f"{random_text(rng, 30)}\n{footer}") for n in (303, 304)]
    docs += [
        (305, f"{random_text(rng, 30)} {question.upper()}"),
        *edge_case_docs("one short line"),
    ]
    docs_df = corpus_with(
        docs, [(n, int(n % 4 == 0)) for n in range(200)], [(1, question)]
    )

    removed_ids = {}
    for name, stage in STAGES[:-1]:
        input_df, docs_df = docs_df, save_table(
            stage(spark, docs_df, str(tmp_path)), out_dir, name
        )
        assert docs_df.columns == input_df.columns
        removed_ids[name] = {
            n
            for (n,) in to_multiset(input_df, "doc_id") - to_multiset(docs_df, "doc_id")
        }
    assert removed_ids == {
        "toxicity": set(range(0, 240, 4)),
        # The document with the maximum ID contains only a short line that also ends an earlier one.
        "line_dedup": {301, 2**63 - 1},
        "near_dedup": {302, 9003},
        "decontamination": {305},
    }
    assert to_multiset(docs_df.filter(col("text").contains(footer)), "doc_id") == {
        (303,): 1
    }
    assert docs_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    assert_conflicting_columns_preserved(docs_df)

    packed_df = STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        docs_df, "doc_id"
    )
    assert count_sequences(packed_df, 2048) > 0


def test_fully_removes_exact_duplicate_ending_in_short_line(spark, tmp_path):
    text = f"{random_text(random.Random(1), 50)}\nThe end"
    deduped_df = dedup_lines(
        spark, make_docs_df(spark, [(1, text), (2, text)]), str(tmp_path)
    )
    assert to_multiset(deduped_df, "doc_id", "text") == {(1, text): 1}


def test_deduplicates_short_line_across_different_contexts(spark, tmp_path):
    docs_df = make_docs_df(
        spark, [(1, "a\nShare this\nb"), (2, "c\nShare this\nd"), (3, "Share this")]
    )
    deduped_df = dedup_lines(spark, docs_df, str(tmp_path))
    assert to_multiset(deduped_df, "doc_id", "text") == {
        (1, "a\nShare this\nb"): 1,
        (2, "c\nd"): 1,
    }


def test_pipeline_handles_empty_tables(spark, corpus_with, tmp_path):
    corpus_with([], [], [])
    packed_df = run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
