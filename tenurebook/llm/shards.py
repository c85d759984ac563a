"""Corpus-wide lookups for jobs that produce a key for nearly every word of the corpus.

Shuffling one row per key would move far more data than the text itself. Instead, documents are
partitioned into shards of bounded size. Each shard sends its *distinct* keys once, serialized into
one row per hash bucket, and each bucket responds in the same order. Positions are never shuffled,
and skew is limited: a passage found in a third of all documents reaches its bucket once per shard,
not once per copy.

A shard task is a generator function. It yields a ``LookupRequest``, is resumed with the response,
and finally yields its result. No state is kept between Spark stages: each stage replays the
generator over the same shuffled texts with the responses so far, so a lost task can be recomputed.
"""

from collections.abc import Callable, Generator, Sequence
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tenurebook.llm.arrays import to_binary_array, sizes_to_offsets, run_starts
from tenurebook.llm.tasks import keep_freed_memory, ship_package
from tenurebook.llm.texts import flatten_to_bytes
from tenurebook.sources.workspace import materialize

# A task needs about 30 times this much memory. Larger shards pack more keys into each shuffle row.
SHARD_BYTES = 6 << 20


class LookupRequest(NamedTuple):
    """Rows to look up. Rows with equal ``routes`` (64-bit partition keys) go to the same bucket."""

    routes: np.ndarray
    rows: pa.Table


class Lookup(NamedTuple):
    """A cross-shard lookup. ``answer`` returns one row per request row in a bucket, in order."""

    request_schema: pa.Schema
    answer: Callable[[pa.Table], pa.Table]
    answer_schema: pa.Schema


ShardTask = Callable[[pa.Table], Generator[LookupRequest | pa.Table, pa.Table, None]]


def run_on_shards(
    docs: DataFrame,
    work: ShardTask,
    lookups: Sequence[Lookup],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Run ``work`` on shards of ``doc_id`` and ``text``. It must yield one request per lookup."""
    ship_package(docs.sparkSession)
    sharded_df, buckets = _assign_shards(docs, shard_bytes)
    shards = sharded_df.groupBy("shard")
    responses = []

    def build_next_stage(output_schema: str) -> DataFrame:
        replay = partial(_replay_shard, work, lookups[: len(responses)], buckets)
        if not responses:
            return shards.applyInArrow(lambda shard: replay(shard, None), output_schema)
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), responses
        )
        return shards.cogroup(combined_df.groupBy("shard")).applyInArrow(
            lambda shard, parcels: replay(shard, parcels), output_schema
        )

    for step, lookup in enumerate(lookups):
        response_df = _run_lookup(
            build_next_stage(_payload_schema(lookup.request_schema)), lookup
        )
        # Later stages reuse this shuffle output instead of recomputing the lookup.
        responses.append(response_df.withColumn("step", lit(step)).repartition("shard"))
    return build_next_stage(schema)


def _assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a ``shard`` that is stable across reads, and the shard count."""
    df = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    row_hash = xxhash64("doc_id", "text")
    row_bytes = coalesce(length("text"), lit(0)) + 16
    stats_df = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("bytes"), count("*").alias("n")
    )
    total_bytes, max_duplicate_bytes = stats_df.agg(
        F.sum("bytes"), F.max(when(col("n") > 1, col("bytes")))
    ).first()
    n_shards = max(
        ceil((total_bytes or 0) / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    if (max_duplicate_bytes or 0) <= shard_bytes:
        return df.withColumn("shard", pmod(row_hash, lit(n_shards))), n_shards
    # Duplicate rows differ only by position, which is nondeterministic and must be materialized.
    position_hash = xxhash64(monotonically_increasing_id())
    return (
        materialize(df.withColumn("shard", pmod(position_hash, lit(n_shards)))),
        n_shards,
    )


def _replay_shard(
    work: ShardTask,
    done: Sequence[Lookup],
    buckets: int,
    shard: pa.Table,
    parcels: pa.Table | None,
) -> pa.Table:
    """Replay a shard task through the completed lookups and return its next request or result."""
    keep_freed_memory()
    task = work(shard.sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    output = next(task)
    for step, lookup in enumerate(done):
        responses = parcels.filter(parcels["step"].to_numpy() == step).sort_by("bucket")
        order, _ = _sort_by_bucket(output.routes, buckets)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        output = task.send(
            _deserialize_rows(responses, lookup.answer_schema).take(inverse_order)
        )
    if not isinstance(output, LookupRequest):
        return output
    order, bucket_ids = _sort_by_bucket(output.routes, buckets)
    starts = run_starts(bucket_ids)
    key_columns = {
        "shard": pa.repeat(shard["shard"][0], len(starts)),
        "bucket": bucket_ids[starts],
    }
    return pa.table(
        key_columns
        | _serialize_rows(output.rows.take(order), np.append(starts, len(order)))
    )


def _sort_by_bucket(
    partition_keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort request rows by bucket, and the sorted bucket ids."""
    bucket_ids = ((partition_keys >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order].astype(np.int32)


def _run_lookup(requests: DataFrame, lookup: Lookup) -> DataFrame:
    def process_bucket(parcels: pa.Table) -> pa.Table:
        keep_freed_memory()
        responses = lookup.answer(_deserialize_rows(parcels, lookup.request_schema))
        key_columns = {"shard": parcels["shard"], "bucket": parcels["bucket"]}
        return pa.table(
            key_columns
            | _serialize_rows(responses, sizes_to_offsets(parcels["n_rows"].to_numpy()))
        )

    by_bucket = requests.groupBy("bucket")
    return by_bucket.applyInArrow(process_bucket, _payload_schema(lookup.answer_schema))


def _payload_schema(schema: pa.Schema) -> str:
    columns = ["shard long", "bucket int", "n_rows long"]
    for field in schema:
        columns.append(f"{field.name} binary")
        if field.type == pa.binary():
            columns.append(f"{field.name}_sizes binary")
    return ", ".join(columns)


def _serialize_rows(rows: pa.Table, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Pack each row range into one row: numbers as raw bytes, strings compressed, with sizes."""
    payload = {"n_rows": pa.array(np.diff(bounds))}
    for name, column in zip(rows.column_names, rows.columns):
        if column.type == pa.binary():
            data, offsets = flatten_to_bytes(column)
            compress = zstandard.ZstdCompressor(level=1).compress
            frames = [
                compress(data[start:end]) for start, end in pairwise(offsets[bounds])
            ]
            payload[name] = pa.array(frames, pa.binary())
            payload[f"{name}_sizes"] = to_binary_array(
                bounds, np.diff(offsets).astype(np.int32)
            )
        else:
            payload[name] = to_binary_array(bounds, column.to_numpy())
    return payload


def _deserialize_rows(parcels: pa.Table, schema: pa.Schema) -> pa.Table:
    columns = {}
    for field in schema:
        if field.type == pa.binary():
            frames = map(
                zstandard.ZstdDecompressor().decompress, parcels[field.name].to_pylist()
            )
            sizes = flatten_to_bytes(parcels[f"{field.name}_sizes"])[0].view(np.int32)
            data = np.frombuffer(b"".join(frames), np.uint8)
            columns[field.name] = to_binary_array(sizes_to_offsets(sizes), data)
        else:
            data, _ = flatten_to_bytes(parcels[field.name])
            columns[field.name] = data.view(field.type.to_pandas_dtype())
    return pa.table(columns, schema=schema)
