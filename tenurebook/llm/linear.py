"""Shared text classifier utilities: character n-grams, linear SVMs and bounded sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, rank

from tenurebook.llm.arrays import sizes_to_offsets, concat_ranges, run_starts
from tenurebook.llm.relational import version
from tenurebook.operators.joins import lookup_join
from tenurebook.sources.workspace import ScratchTables

# Odd 32-bit multipliers: one for the rolling n-gram hash and one for the final bit mixing.
ROLL = np.uint32(0x9E3779B1)
SCRAMBLE = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def stacked(parts: Sequence["SparseRows"]) -> "SparseRows":
        """Stack one or more matrices vertically."""
        return SparseRows(
            sizes_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
            np.concatenate([part.columns for part in parts], dtype=np.int32),
            np.concatenate([part.values for part in parts], dtype=np.float32),
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored value."""
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored value in that row."""
        return np.repeat(row_values.astype(np.float32), np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[positions], self.values[positions]
        )


def count_char_ngrams(texts: pa.Array, orders: range, bits: int) -> SparseRows:
    """Count the character n-grams in each text, hashed to ``bits``-bit feature indices.

    Each full text is lowercased and padded with a space at both ends. Nulls are treated as empty.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, ord(" "))
    key_type = np.uint32 if len(padded) <= 1 << 32 - bits else np.uint64
    row_keys = np.arange(len(padded), dtype=key_type) << bits
    rows = np.repeat(row_keys, [len(text) for text in padded])
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for order in range(1, orders.stop):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * ROLL
        if order in orders:
            start_rows = rows[: len(hashes)]
            features = (hashes ^ hashes >> 15) * SCRAMBLE >> 32 - bits
            keys.append((start_rows | features)[start_rows == rows[order - 1 :]])
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    unique_keys = keys[starts]
    return SparseRows(
        np.append(np.searchsorted(unique_keys, row_keys), len(unique_keys)),
        (unique_keys & (1 << bits) - 1).astype(np.int32),
        np.diff(starts, append=len(keys)).astype(np.float32),
    )


@dataclass(frozen=True)
class LinearMachine:
    """A linear support vector machine."""

    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return each row's decision margin. A positive margin predicts the positive class."""
        return (
            features.row_sums(self.weights[features.columns] * features.values)
            + self.bias
        )

    def to_bytes(self) -> bytes:
        """Serialize the model for storage in a binary column."""
        return np.append(self.weights, self.bias).astype("<f4").tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> "LinearMachine":
        """Deserialize a model written by ``to_bytes``."""
        params = np.frombuffer(bytes(data), "<f4")
        return LinearMachine(params[:-1], float(params[-1]))


def fit_linear_svm(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    cost: float = 1.0,
    max_epochs: int = 40,
) -> LinearMachine:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(n_features)
    bias = 0.0
    diagonal_term = 0.5 / cost
    hessian_diag = (rows.row_sums(rows.values**2) + 1 + diagonal_term).tolist()
    signs = np.where(labels, 1.0, -1.0).tolist()
    duals = [0.0] * len(labels)
    columns, values = (
        np.split(flat, rows.offsets[1:-1]) for flat in (rows.columns, rows.values)
    )
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(signs)).tolist():
            margin = float(weights.take(columns[row]) @ values[row]) + bias
            gradient = signs[row] * margin - 1 + diagonal_term * duals[row]
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights[columns[row]] += step * signs[row] * values[row]
                bias += step * signs[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < 0.05:
            break
    return LinearMachine(weights, bias)


def margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map margins to [0, 1] with a sigmoid: 0.5 at the decision boundary, 0.95 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(1.5 * margins)


@dataclass(frozen=True)
class SampleLimit:
    """Maximum training sample size. Both limits are split evenly across labels."""

    texts: int = 20_000
    chars: int = 16_000_000


def draw_bounded_sample(
    labelled: DataFrame, docs: DataFrame, limit: SampleLimit, scratch: ScratchTables
) -> DataFrame:
    """Sample distinct full texts by hash, up to ``limit``, with their ``label`` and ``version``.

    ``labelled`` holds the ``label``, ``version`` and ``chars`` count of each text in ``docs``, so
    the sample is chosen without shuffling text. Texts longer than their label's quota are skipped.
    """
    metadata = scratch.write(labelled.select("label", "version", "chars").distinct())
    label_counts = metadata.groupBy("label").count()
    n_labels = max(label_counts.count(), 1)
    max_texts = max(limit.texts // n_labels, 1)
    max_chars = limit.chars // n_labels
    hash_fraction = col("version") / 2.0**64 + 0.5
    w = Window.partitionBy("label").orderBy("version")
    sampled_keys = (
        lookup_join(metadata.filter(col("chars") <= max_chars), label_counts, ["label"])
        .filter(hash_fraction * col("count") <= 2 * max_texts + 20)
        .withColumn(
            "fits",
            (rank().over(w) <= max_texts) & (F.sum("chars").over(w) <= max_chars),
        )
        .filter("fits")
        .select("label", "version")
    )
    sample = docs.select(version(), "text").join(broadcast(sampled_keys), "version")
    return scratch.write(sample.dropDuplicates(["label", "version"]))
