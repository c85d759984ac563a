"""Test reports on the sample tables against brute-force results or held-out labels."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow.parquet as pq
import pytest

from tenurebook.llm import reports
from tenurebook.llm.tables import read_corpus_table
from tenurebook.llm.tokenizing import load_tokenizer, tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import to_multiset
from tests.llm.test_packing import count_sequences
from tests.llm.test_top_k import brute_force_top_k


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def read_output_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


@pytest.fixture(scope="module")
def folder(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return read_output_rows(folder, "documents", "doc_id", "text")


def test_near_duplicate_report(spark, folder, docs):
    report_df = reports.near_duplicate_report(spark, folder)
    assert to_multiset(report_df, "*") == brute_force.near_duplicate_rows(docs, 3, 85)


def test_contamination_report(spark, folder, docs):
    expected = brute_force.contamination_rows(
        docs, read_output_rows(folder, "benchmark", "item_id", "text"), 10
    )
    assert set(to_multiset(reports.contamination_report(spark, folder), "*")) == {
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            sha256(",".join(sorted(map(str, items)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in expected
    }


def test_nearest_vector_report(spark, folder):
    embeddings = read_output_rows(folder, "embeddings", "vec_id", "embedding")
    rows = [
        (n, np.floor(256 * np.array(vector)).astype(int).tolist())
        for n, vector in embeddings
    ]
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 50 == 0], 5)
    assert to_multiset(reports.nearest_vector_report(spark, folder), "*") == expected


def test_repeated_line_report(spark, folder, docs):
    report_df = reports.repeated_line_report(spark, folder)
    assert to_multiset(report_df, "*") == brute_force.line_rows(docs, 1, 200)


def test_repeated_passage_report(spark, folder, docs):
    expected = Counter(
        (*row[:3], sha256(row[4])) for row in brute_force.passage_rows(docs, 13)
    )
    assert to_multiset(reports.repeated_passage_report(spark, folder), "*") == expected


def test_repeated_byte_report(spark, folder, docs):
    expected = Counter(
        (*row[:4], sha256(row[4])) for row in brute_force.repeated_byte_rows(docs, 200)
    )
    assert to_multiset(reports.repeated_byte_report(spark, folder), "*") == expected


def test_packing_report(spark, folder, docs):
    tokenizer = load_tokenizer(tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_tokens in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected[
                doc_id,
                piece_index,
                piece_index * 2048,
                len(piece_tokens),
                zlib.crc32(piece_tokens),
            ] += 1
    packed_df = reports.packing_report(spark, folder)
    assert (
        to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_sequences(packed_df, 2048)
        <= ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_chat_digests(spark, folder):
    conversations, expected = defaultdict(list), set()
    for conv_id, _, *turn in sorted(
        read_output_rows(folder, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.add(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    digests_df = reports.compute_chat_digests(
        read_corpus_table(spark, folder, "conversations")
    )
    assert set(to_multiset(digests_df.drop("formatted_chars"), "*")) == expected


def test_language_report_on_held_out_rows(spark, sample_dir):
    labels = dict(read_output_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = to_multiset(
        reports.language_report(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert {n for n, _ in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert sum(labels[n] == language for n, language in held_out) >= 0.97 * len(
        held_out
    )


def test_toxicity_report_on_held_out_rows(spark, large_sample_dir):
    labels = dict(read_output_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    held_out_df = reports.toxicity_report(spark, large_sample_dir).filter("held_out")
    confusion = Counter(
        (labels.get(n), predicted)
        for n, predicted in to_multiset(held_out_df, "doc_id", "predicted")
    )
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + confusion[1, 0] + confusion[0, 1]
    )
