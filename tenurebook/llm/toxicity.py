"""Toxicity classifier: a linear SVM on character n-grams scaled by naive Bayes log-count ratios.

Based on NBSVM from Wang and Manning, "Baselines and bigrams" (2012). The ratios are computed over
all labelled documents, and the SVM is trained on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, desc, length, log, when

from tenurebook.llm.linear import (
    LinearMachine,
    SampleLimit,
    SparseRows,
    draw_bounded_sample,
    count_char_ngrams,
    margins_to_confidence,
    fit_linear_svm,
)
from tenurebook.llm.relational import DOCUMENT_KEY, hint_text_join, version
from tenurebook.llm.tasks import ship_package, iter_text_slices
from tenurebook.operators.joins import lookup_join
from tenurebook.sources.workspace import ScratchTables

ORDERS = range(3, 7)
HASH_BITS = 22
# Select only n-grams whose association with the label passes a G-test at about p = 0.0001.
MIN_EVIDENCE = 15.0
MAX_FEATURES = 1 << 17
# Additive smoothing: a document pseudo-count for each n-gram, split across both classes.
SMOOTHING = 4
# Down-weight n-grams in texts with more than this many, so chance matches don't accumulate.
TYPICAL_NGRAMS = 8000
# Partial counts are shuffled as this many compressed hash ranges.
COUNT_RANGES = 256
COST = 0.1


@dataclass(frozen=True)
class ScaledNgrams:
    """Sorted hashes of the selected n-grams and their log-count ratios."""

    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> Iterator[SparseRows]:
        """Yield sparse feature rows for each slice of ``texts``."""
        hash_to_column = np.full(1 << HASH_BITS, -1, np.int32)
        hash_to_column[self.hashes] = np.arange(len(self.hashes))
        for text_slice in iter_text_slices(texts):
            ngrams = count_char_ngrams(texts[text_slice], ORDERS, HASH_BITS)
            columns = hash_to_column[ngrams.columns]
            selected = np.flatnonzero(columns >= 0)
            counts = SparseRows(
                np.searchsorted(selected, ngrams.offsets),
                columns[selected],
                ngrams.values[selected],
            )
            length_factors = counts.spread(
                np.maximum(ngrams.row_sums(ngrams.values) / TYPICAL_NGRAMS, 1)
            )
            presence = np.minimum(counts.values / np.sqrt(length_factors), 1)
            yield SparseRows(
                counts.offsets, counts.columns, presence * self.ratios[counts.columns]
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, picklable classifier whose size is independent of the corpus size."""

    features: ScaledNgrams
    machine: LinearMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a score from 0 to 1 for each text, where 0.5 or higher means toxic."""
        margins = [self.machine.margins(rows) for rows in self.features.of(texts)]
        return pa.array(margins_to_confidence(np.concatenate([[], *margins])))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train a classifier on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Null ids, null labels, labels with no matching document, and null or empty texts are skipped. An
    id with conflicting labels is treated as toxic. Identical texts with different ids are
    deduplicated; only duplicate rows count more than once in the ratios. Other columns are ignored.
    If either class has no examples, the model classifies everything as non-toxic.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter(col("text") != "")
    doc_labels = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("label"))
    with ScratchTables() as scratch:
        doc_keys = docs.select("doc_id", version(), length("text").alias("chars"))
        text_groups = lookup_join(doc_keys, doc_labels, ["doc_id"]).groupBy(
            "label", "version", "chars"
        )
        labelled = scratch.write(text_groups.agg(F.min("doc_id").alias("doc_id")))
        n_toxic, n_clean = labelled.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        if not n_toxic or not n_clean:
            return _untrained_model()
        examples = lookup_join(
            docs.select("*", version()), hint_text_join(labelled), DOCUMENT_KEY
        )
        features = _log_count_ratios(examples, n_toxic, n_clean)

        def fit(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([("version", "ascending"), ("label", "ascending")])
            rows = SparseRows.stacked(
                list(features.of(sample["text"].combine_chunks()))
            )
            svm = fit_linear_svm(
                rows, sample["label"].to_numpy(), len(features.hashes), COST
            )
            return pa.table({"machine": [svm.to_bytes()]})

        sample = draw_bounded_sample(labelled, docs, sample_limit, scratch)
        model_row = sample.groupBy().applyInArrow(fit, "machine binary").first()
    if not model_row:
        return _untrained_model()
    return ToxicityModel(features, LinearMachine.from_bytes(model_row.machine))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed over the full ``text`` without a shuffle.

    Null or empty text scores the same as text with no selected n-grams. Identical texts get
    identical scores. An existing ``score`` column is overwritten and other columns pass through.
    Empty input produces empty output.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    ship_package(docs.sparkSession)
    return toxicity("text")


def _untrained_model() -> ToxicityModel:
    empty = np.zeros(0, np.int64)
    return ToxicityModel(ScaledNgrams(empty, empty), LinearMachine(empty, bias=-1.0))


def _log_count_ratios(labelled: DataFrame, n_toxic: int, n_clean: int) -> ScaledNgrams:
    """Compute log-count ratios from per-class document frequencies and select n-grams by G-test."""
    counts = (
        labelled.select("text", "label")
        .mapInArrow(_count_document_frequencies, "range long, counts binary")
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(_merge_partial_counts, "hash long, toxic long, clean long")
    )
    toxic = col("toxic")
    clean = col("clean")
    total = n_toxic + n_clean
    doc_fraction = (toxic + clean) / total
    contingency_cells = (
        (toxic, n_toxic * doc_fraction),
        (clean, n_clean * doc_fraction),
        (n_toxic - toxic, n_toxic * (1 - doc_fraction)),
        (n_clean - clean, n_clean * (1 - doc_fraction)),
    )
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    ratio = log(
        (toxic / n_toxic + SMOOTHING / total) / (clean / n_clean + SMOOTHING / total)
    )
    selected = (
        counts.select(
            "hash", ratio.cast("float").alias("ratio"), g_statistic.alias("evidence")
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "hash")
        .limit(MAX_FEATURES)
        .toArrow()
        .sort_by("hash")
    )
    return ScaledNgrams(selected["hash"].to_numpy(), selected["ratio"].to_numpy())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's counts by hash and class in place; emit one row per hash range."""
    counts = np.zeros(2 << HASH_BITS, np.int32)
    for batch in batches:
        labels = batch["label"].cast(pa.int64()).to_numpy()
        for text_slice in iter_text_slices(batch["text"]):
            ngrams = count_char_ngrams(batch["text"][text_slice], ORDERS, HASH_BITS)
            indices = (
                np.repeat(labels[text_slice], np.diff(ngrams.offsets))
                + 2 * ngrams.columns
            )
            np.add.at(counts, indices, np.int32(1))
    compressed = list(
        map(zstandard.ZstdCompressor(level=1).compress, np.split(counts, COUNT_RANGES))
    )
    yield pa.record_batch({"range": np.arange(COUNT_RANGES), "counts": compressed})


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts and emit the nonzero n-gram totals. Input must be sorted by ``range``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for range_id, range_rows in groupby(rows, lambda row: row["range"]):
        partial_counts = (
            np.frombuffer(zstandard.decompress(row["counts"]), np.int32)
            for row in range_rows
        )
        clean, toxic = (
            sum(counts.astype(np.int64) for counts in partial_counts).reshape(-1, 2).T
        )
        nonzero = np.flatnonzero(clean + toxic)
        hashes = range_id * len(clean) + nonzero
        yield pa.record_batch(
            {"hash": hashes, "toxic": toxic[nonzero], "clean": clean[nonzero]}
        )
