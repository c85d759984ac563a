"""Test the line suffix array against a naive sort, and line deduplication against brute force."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql.functions import size

from tenurebook.llm import line_suffixes
from tenurebook.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tenurebook.llm.line_suffixes import (
    build_line_suffix_array,
    find_repeated_line_runs,
)
from tenurebook.sources.workspace import ScratchTables
from tests.llm.brute_force import line_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    to_multiset,
)


def collect_dedup_results(df):
    return to_multiset(
        df.withColumn("runs", size("runs")), "doc_id", "n_removed", "runs", "text"
    )


@pytest.fixture
def small_sections(monkeypatch):
    monkeypatch.setattr(line_suffixes, "SECTION_BITS", 3)


@pytest.mark.usefixtures("small_sections")
def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab", (5, 1), k=rng.randint(1, 16))) for _ in range(30)
    ]
    docs_df = make_docs_df(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    line_ids = dict(zip("ab", spark.sql("SELECT xxhash64('a'), xxhash64('b')").first()))
    suffixes = sorted(
        ([line_ids[line] for line in text[start:]], texts.index(text), start)
        for text in set(texts)
        for start in range(len(text))
    )
    expected, previous = Counter(), []
    for rank, (suffix, doc_id, line) in enumerate(suffixes):
        if suffix != previous:
            expected[doc_id, line, rank, len(commonprefix([previous, suffix]))] += 1
        previous = suffix
    with ScratchTables() as scratch:
        suffix_array_df = build_line_suffix_array(
            find_repeated_line_runs(docs_df, scratch), scratch
        )
        assert (
            to_multiset(suffix_array_df, "place.doc_id", "place.line", "rank", "lcp")
            == expected
        )


def test_keeps_only_first_occurrence_of_short_line_by_default(spark):
    docs = edge_case_docs("one short line")
    docs += [
        (1, "a\nShare this\nb"),
        (2, "c\nShare this\nd"),
        (3, "Share this"),
        (4, "-\ne\n-"),
    ]
    actual = collect_dedup_results(remove_repeated_lines(make_docs_df(spark, docs)))
    assert actual == line_rows(docs, 1, 200)
    assert {(1, 0, 0, "a\nShare this\nb"), (2, 1, 1, "c\nd")} <= set(actual)
    assert {(3, 1, 1, ""), (4, 1, 1, "-\ne")} <= set(actual)


def test_handles_runs_long_lines_blank_lines_and_edge_cases(spark):
    long_line = random_text(random.Random(1), 50)
    docs = edge_case_docs("a shared\npair of lines")
    docs += [
        (1, "Title\none\ntwo\nthree"),
        (2, "Title\nown\n one \r\n\n \ntwo\nthree\nend\n"),
    ]
    docs += [
        (3, f"\n\n{long_line}\nx"),
        (4, f"\n\ny\n{long_line}"),
        (5, "la\nla\nla\nla"),
    ]
    deduped_df = remove_repeated_lines(make_docs_df(spark, docs), min_lines=2)
    actual = collect_dedup_results(deduped_df)
    assert actual == line_rows(docs, 2, 200)
    assert {(2, 3, 1, "Title\nown\nend\n"), (4, 1, 1, "\n\ny"), (5, 3, 1, "la")} <= set(
        actual
    )
    assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.usefixtures("small_sections")
@pytest.mark.parametrize("min_lines", [1, 5])
def test_matches_brute_force_on_low_cardinality_lines(spark, min_lines):
    rng = random.Random(2)
    lines = ["a", "b", "a rather long line"]
    docs = [
        (n, "\n".join(rng.choices(lines, (9, 9, 1), k=rng.randrange(9))))
        for n in range(60)
    ]
    deduped_df = remove_repeated_lines(
        make_docs_df(spark, docs), min_lines, long_line_chars=10
    )
    assert collect_dedup_results(deduped_df) == line_rows(docs, min_lines, 10)


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_entire_run_when_short_lines_follow_long_line(spark, min_lines):
    long_line = random_text(random.Random(3), 50)
    text = "\n".join([long_line, "short", "shorter"][:min_lines])
    docs = [(1, text), (2, text), (3, f"own\n{text}\nend"), (4, f"{long_line}\nother")]
    actual = collect_dedup_results(
        remove_repeated_lines(make_docs_df(spark, docs), min_lines)
    )
    assert actual == Counter(
        [
            (1, 0, 0, text),
            (2, min_lines, 1, ""),
            (3, min_lines, 1, "own\nend"),
            (4, 1, 1, "other"),
        ]
    )
    assert actual == line_rows(docs, min_lines, 200)


def test_drops_only_documents_emptied_by_dedup(spark):
    docs_df = make_docs_df(
        spark, [(1, "a\nb"), (2, "a\nb"), (3, "a\nb\nc"), (4, ""), (5, None)]
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(to_multiset(deduped_df, "doc_id", "text")) == {
        (1, "a\nb"),
        (3, "c"),
        (4, ""),
        (5, None),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).count() == 0
