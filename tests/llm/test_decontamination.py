"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from tenurebook.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import plan_of
from tests.llm.brute_force import contamination_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    table,
    to_multiset,
)


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def collect_contamination(df):
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in df.collect()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_matches_brute_force_across_item_lengths_and_edge_cases(
    spark, configure, max_broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    question = random_text(rng, 25)
    null_id_text = random_text(rng, 10)
    words = question.split()
    items = [
        (10, question),
        (10, question),
        (9, " ".join(words[5:16])),
        (3, "Été, ok?"),
        (4, "w1"),
    ]
    items += [(5, None), (6, "?!"), (None, null_id_text)]
    docs = edge_case_docs(question)
    docs += [
        (1, "; ".join(words[:10]).upper()),
        (2, " ".join(words[:9])),
        (3, f"x {null_id_text}"),
    ]
    docs += [
        (4, "ÉTé_OK"),
        (5, "été ok"),
        (6, "Été"),
        (7, f"{question} and {question}"),
    ]
    result_df = find_contamination(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, items),
        10,
        max_broadcast_bytes,
    )
    plan = plan_of(result_df)
    assert not re.search("Python|Pandas|Arrow", plan)
    assert ("BroadcastHashJoin" in plan) == bool(max_broadcast_bytes)
    assert collect_contamination(result_df) == contamination_rows(docs, items, 10)
    assert_conflicting_columns_preserved(result_df)


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = make_docs_df(
        spark, [(1, "- Keep this: A b, c! And this."), (2, "a b"), (3, None)]
    )
    docs_df = docs_df.withColumnRenamed("hash", "n_hit")
    benchmark_df = make_benchmark_df(spark, [(1, "a b c")])
    trimmed_df = cut_contaminated_spans(docs_df, benchmark_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert trimmed_df.columns == clean_df.columns == docs_df.columns
    assert set(to_multiset(trimmed_df, "text")) == {
        ("- Keep this: And this.",),
        ("a b",),
        (None,),
    }
    assert set(to_multiset(clean_df, "doc_id", "n_hit")) == {(2, "extra"), (3, "extra")}


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    result_df = find_contamination(
        make_docs_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert collect_contamination(result_df) == contamination_rows(docs, items, 10)
