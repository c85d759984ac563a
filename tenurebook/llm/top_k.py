"""Exact top-k inner-product search over quantised vectors, using a bit-sliced index.

The index is a table of blocks built within each input partition. The query set can be as large as
the index, so it isn't broadcast. Instead, each query batch (``lot``) is cogrouped with each index
partition (``lane``). Every such pair has bounded size and computes a local top-k, and a final
ranking merges these into the global top-k.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tenurebook.llm.bit_slices import SlicedBlock
from tenurebook.llm.tasks import ship_package
from tenurebook.sources.workspace import materialize

BLOCK_ROWS = 8192
INDEX_PARTITION_ROWS = 1 << 19
QUERY_BATCH_SIZE = 2048
INDEX_SCHEMA = "n_rows long, ids binary, lows binary, slices binary"
MATCH_COLUMNS = ("query_id", "query_version", "vec_id", "score")


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise ``floor(scale * embedding)``.

    Drops rows with a null id, vector or component, a non-finite component, or a norm large enough
    that an inner product could overflow 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**63)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build an index from the output of ``quantise``. It can be persisted like any other table."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                rows = batch[start : start + block_rows]
                block = SlicedBlock.of(
                    rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
                )
                serialized = {
                    name: [array.tobytes()] for name, array in vars(block).items()
                }
                yield pa.record_batch({"n_rows": [len(rows)], **serialized})

    ship_package(vectors.sparkSession)
    blocks = vectors.select("vec_id", "vector").mapInArrow(build_blocks, INDEX_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    index_partition_rows: int = INDEX_PARTITION_ROWS,
    query_batch_size: int = QUERY_BATCH_SIZE,
) -> DataFrame:
    """Return the top-k matches by inner product for each query.

    The output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Queries must also come from ``quantise``. Rows with the query's own id are excluded, and ties
    are broken by the smaller id. If there are fewer than k candidates, all are returned. Shorter or
    empty vectors are zero-padded. Duplicate index rows are separate candidates, duplicate queries
    are deduplicated, and different queries sharing an id are ranked separately. An empty index or
    query set produces empty output.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(index.sparkSession)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    queries = materialize(queries.select("vec_id", "vector").distinct())
    n_partitions = max(
        ceil((index.agg(F.sum("n_rows")).first()[0] or 0) / index_partition_rows), 1
    )
    n_batches = max(
        ceil(queries.count() / query_batch_size), ceil(2 * parallelism / n_partitions)
    )

    def replicate_and_group(
        df: DataFrame, bucket_col: str, replica_col: str, *hash_cols: str
    ) -> DataFrame:
        bucket_counts = {"lane": n_partitions, "lot": n_batches}
        bucketed = df.withColumn(
            bucket_col, pmod(F.hash(*hash_cols), lit(bucket_counts[bucket_col]))
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(bucket_counts[replica_col] - 1)))
        )
        # Groups are compute-heavy for their size, so fix the task count to prevent AQE coalescing.
        n_tasks = min(n_partitions * n_batches, 64 * parallelism)
        return replicated.repartition(n_tasks, "lane", "lot").groupBy("lane", "lot")

    queries = queries.withColumn("version", xxhash64("vector"))
    cogrouped = replicate_and_group(index, "lane", "lot", "block").cogroup(
        replicate_and_group(queries, "lot", "lane", "vec_id", "version")
    )
    schema = ", ".join(f"{name} long" for name in MATCH_COLUMNS)
    candidates = cogrouped.applyInArrow(
        lambda blocks, batch: _search_partition(blocks, batch, k), schema
    )
    rank_window = Window.partitionBy("query_id", "query_version").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix with at least one column."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_partition(blocks: pa.Table, query_batch: pa.Table, k: int) -> pa.Table:
    """Return the top-k matches within one index partition for each query in a batch."""
    query_ids = query_batch["vec_id"].to_numpy()
    queries = _to_padded_matrix(query_batch["vector"])
    top_k = np.zeros((3, 0), np.int64)
    for block in blocks.to_pylist() if len(query_batch) else ():
        ids, lows = (np.frombuffer(block[name], np.int64) for name in ("ids", "lows"))
        slices = np.frombuffer(block["slices"], "<u8").reshape(
            -1, len(lows), ceil(len(ids) / 64)
        )
        top_k = np.hstack(
            [top_k, *SlicedBlock(ids, lows, slices).top(query_ids, queries, k)]
        )
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        top_k = top_k[
            :, np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) < k
        ]
    query_idx, ids, scores = top_k
    return pa.table(
        [
            query_ids[query_idx],
            query_batch["version"].to_numpy()[query_idx],
            ids,
            scores,
        ],
        MATCH_COLUMNS,
    )
