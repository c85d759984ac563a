"""Test the toxicity and language classifiers on held-out texts. Words and languages are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from tenurebook.llm.language_id import identify_language, train_language_id
from tenurebook.llm.linear import SampleLimit, draw_bounded_sample, count_char_ngrams
from tenurebook.llm.relational import version
from tenurebook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tenurebook.sources.workspace import ScratchTables
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    table,
    to_multiset,
    with_conflicting_columns,
)

TOXIC_WORDS = ("grumblefink", "snorfhead", "blargle")
SYLLABLES = {
    "es": "ra mi lo ña".split(),
    "pt-BR": "ra mi lo ção".split(),
    "it": "ra mi lo zzi".split(),
    "de": "sch ung keit ber".split(),
    "other": "да ни ко ва".split(),
}


def random_toxic_text(rng):
    return f"{random_text(rng, 20)} {rng.choice(TOXIC_WORDS).title()} {random_text(rng, 20)}"


def random_language_text(rng, language, num_words=25):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def make_labels_df(spark, labels):
    return with_conflicting_columns(table(spark, labels, "doc_id long, toxic int"))


def test_counts_char_ngrams_per_text():
    texts = ["Banana é🏠é🏠", None, "", "a\nb a b"]
    features = count_char_ngrams(pa.array(texts), range(2, 5), bits=22)
    for row, text in enumerate(texts):
        padded = f" {(text or '').lower()} ".replace("\n", " ")
        ngram_counts = Counter(
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        )
        assert sorted(
            features.values[features.offsets[row] : features.offsets[row + 1]]
        ) == sorted(ngram_counts.values())


@pytest.mark.parametrize("bound", [SampleLimit(texts=20), SampleLimit(chars=80)])
def test_sample_respects_limit_and_retains_rare_labels(spark, bound):
    docs_df = make_docs_df(spark, [(n, f"{n % 500:04}") for n in range(2000)])
    rare_label = (col("text") == "0007").alias("label")
    labelled_df = docs_df.select(rare_label, version(), length("text").alias("chars"))
    with ScratchTables() as scratch:
        sample_df = draw_bounded_sample(labelled_df, docs_df, bound, scratch)
        assert to_multiset(sample_df, "label") == {(False,): 10, (True,): 1}


def test_scores_toxicity_of_held_out_and_edge_case_rows(spark):
    rng = random.Random(0)
    docs = [
        (n, random_text(rng, 41) if n % 5 else random_toxic_text(rng))
        for n in range(500)
    ]
    edge_cases = edge_case_docs("nothing rude")
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (7777, 1), (9000, 1), (9003, 0), (9005, 0)]
    docs_df = make_docs_df(
        spark,
        docs
        + edge_cases
        + [(-10, f"{random_text(rng, 20_000)} {' '.join(TOXIC_WORDS * 9)}")],
    )
    model = train_toxicity(docs_df, make_labels_df(spark, labels))
    scored_df = score_toxicity(docs_df, model)
    scores = list(to_multiset(scored_df, "doc_id", "score").elements())
    assert len(scores) == len(docs) + len(edge_cases) + 1
    assert all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        -10,
        *range(0, 500, 5),
    }
    assert drop_toxic(docs_df, model).count() == 400 + len(edge_cases)
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("docs", "labels"), [([], [(1, 1)]), ([(1, "a")], []), ([(1, "a")], [(1, 0)])]
)
def test_drop_toxic_keeps_all_rows_when_training_lacks_a_class(spark, docs, labels):
    docs_df = make_docs_df(spark, docs)
    assert drop_toxic(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))
    ).count() == len(docs)


def test_identifies_language_of_held_out_and_edge_case_rows(spark):
    rng = random.Random(0)
    examples = [
        (random_language_text(rng, language), language)
        for language in list(SYLLABLES) * 30
    ]
    examples += [
        examples[0],
        (None, "es"),
        ("123", "zz"),
        (random_language_text(rng, "de"), None),
    ]
    model = train_language_id(
        with_conflicting_columns(table(spark, examples, "text string, lang string"))
    )
    assert set(model.by_family) == {("de",), ("es", "it", "pt-BR"), ("other",)}
    assert len(model.by_pair) == 3

    expected = [
        (random_language_text(rng, language), language)
        for language in list(SYLLABLES) * 10
    ]
    expected += [
        expected[0],
        (
            random_language_text(rng, "es")
            + " "
            + random_language_text(rng, "it", 40_000),
            "it",
        ),
    ]
    expected += [(text, "und") for text in (None, "", " 12 ?! 🏠")]
    predictions_df = identify_language(
        make_docs_df(spark, [(None, text) for text, _ in expected]), model
    )
    assert to_multiset(predictions_df, "text", "lang_pred") == Counter(expected)
    for language, score in to_multiset(predictions_df, "lang_pred", "score"):
        assert score == 0 if language == "und" else 0.5 < score <= 1
    assert_conflicting_columns_preserved(predictions_df)


@pytest.mark.parametrize(
    ("examples", "answer"), [([], "und"), ([("some text", "en")], "en")]
)
def test_language_id_handles_minimal_training_data_and_empty_input(
    spark, examples, answer
):
    model = train_language_id(table(spark, examples, "text string, lang string"))
    assert (
        identify_language(make_docs_df(spark, [(1, "words")]), model).first().lang_pred
        == answer
    )
    assert identify_language(make_docs_df(spark, []), model).count() == 0
