"""Pack tokenized pieces into as few bounded-length training sequences as possible.

Only a length histogram is collected to the driver, and only the packing plan is broadcast. Pieces
of equal length are interchangeable, so each is assigned a slot by its row number within its length.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tenurebook.llm.packing_plan import PackingPlan, plan_packing
from tenurebook.llm.relational import with_exclusive_running_sum
from tenurebook.sources.workspace import materialize

SLOT_COLUMNS = (
    "length",
    "first_piece",
    "end_piece",
    "first_sequence",
    "each",
    "first_offset",
)
# Plans have about three slots per pattern at any corpus size. Above this limit they are shuffled.
MAX_BROADCAST_SLOTS = 1_000_000


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    The total ``length`` of a sequence never exceeds ``capacity``; a longer piece raises an error.
    Pieces with a null or non-positive length are left unassigned. Identical pieces and duplicate
    rows each get their own position, in no guaranteed order. Existing columns with the two output
    names are overwritten; all others pass through. Empty input produces empty output.
    """
    length = when(col("length") > 0, col("length")).otherwise(0).cast("long")
    # The partition id acts as a salt, avoiding skew when one length dominates the corpus.
    staged = materialize(
        pieces.select(
            struct("*").alias("piece"),
            length.alias("length"),
            spark_partition_id().alias("task"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    bins = staged.filter(col("length") > 0).groupBy(least("length", lit(capacity + 1)))
    table = _build_slot_table(plan_packing(dict(bins.count().collect()), capacity))
    slots = pieces.sparkSession.createDataFrame(table).withColumnRenamed(
        "length", "slot_length"
    )
    if len(table) <= MAX_BROADCAST_SLOTS:
        slots = broadcast(slots)

    numbered = with_exclusive_running_sum(
        staged, ["length"], col("task"), "serial", lit(1), "number"
    )
    in_slot = col("number").between(col("first_piece"), col("end_piece") - 1)
    index_in_slot = col("number") - col("first_piece")
    sequence_id = col("first_sequence") + call_function(
        "div", index_in_slot, col("each")
    )
    offset = col("first_offset") + index_in_slot % col("each") * col("length")
    packed_piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    joined = numbered.join(
        slots, (col("length") == col("slot_length")) & in_slot, "left"
    )
    return joined.select(packed_piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and ``pieces`` (doc_id, offset, length)."""
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "token_ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda a, b: concat(a, b)).alias(
            "token_ids"
        ),
        transform("parts", lambda part: part.dropFields("token_ids")).alias("pieces"),
    )


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Map each run of equal lengths in a layout to the range of piece numbers that fills it."""
    rows, assigned, sequence_id = [], {}, 0
    for layout, n_sequences in sorted(plan.items()):
        offset = 0
        for length, run in groupby(layout):
            per_sequence = len(list(run))
            first_piece = assigned.get(length, 0)
            assigned[length] = first_piece + per_sequence * n_sequences
            rows.append(
                (
                    length,
                    first_piece,
                    assigned[length],
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )
