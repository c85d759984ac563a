"""Pack conversations into prefix trees for training, so shared prefixes are computed only once.

Sorting conversations by their turns puts them in the depth-first order of the global prefix tree.
Each task then streams through its range partition and emits only the turns not shared with the
previous conversation. A system prompt that starts a third of all conversations causes no skew: it
is a long range that is spread across partitions, and is repeated once per size-limited tree.

Each tree row contains:

- ``token_ids``, ``loss_mask`` and ``position_ids`` (a token's position within its conversations);
- ``nodes``, one per turn: its token range from ``start`` to ``end`` (exclusive), the number of
  ``conversations`` that include it (its loss weight), and its ``ancestors``, the intervals that
  its tokens attend to in addition to the earlier tokens of the node itself;
- ``members``: each conversation's ``conv_id`` and the index of its ``last_node``.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenurebook.llm.chat_template import ChatCodec, ChatTemplate
from tenurebook.llm.tasks import ship_package

MAX_TREE_TOKENS = 8192
MAX_TREE_MEMBERS = 4096
ROWS_PER_BATCH = 128
TREE_SCHEMA = """
    token_ids array<int>, loss_mask array<boolean>, position_ids array<int>,
    nodes array<struct<
        start: int, end: int, conversations: int, ancestors: array<struct<start: int, end: int>>
    >>,
    members array<struct<conv_id: long, last_node: int>>
"""
TRANSCRIPT_SCHEMA = """
    conv_id long, turns array<struct<role: string, text: string>>,
    formatted string, loss_text string
"""


def build_chat_trees(
    turns: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    max_tree_tokens: int = MAX_TREE_TOKENS,
) -> DataFrame:
    """Build prefix trees from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Trees are limited to ``max_tree_tokens``, but conversations are never truncated: a longer one
    gets its own tree, shared with any duplicates. Partitioning affects which conversations share a
    tree, but not how each one decodes.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then by role and
    text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = struct(
        col("turn").isNull(), "turn", struct(role, text).alias("content")
    )
    conversations = turns.groupBy(col("conv_id").cast("long").alias("conv_id")).agg(
        sort_array(collect_list(sortable_turn))["content"].alias("turns")
    )
    # Hashes are only a sort key. Turns are compared by value before merging, so collisions are safe.
    path = transform("turns", lambda turn: xxhash64(turn))
    sorted_conversations = (
        conversations.withColumn("path", path)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    schema = StructType.fromDDL(TREE_SCHEMA)

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(
            _iter_rows(batches), _get_codec(template, tokenizer_file), max_tree_tokens
        )
        return _to_record_batches(trees, schema)

    ship_package(turns.sparkSession)
    return sorted_conversations.select("conv_id", "turns").mapInArrow(
        build_partition_trees, schema
    )


def read_chat_trees(
    trees: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation from the tokens that the model attends to in its tree.

    Returns ``conv_id``, the unescaped ``turns``, the ``formatted`` text including markers, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """
    schema = StructType.fromDDL(TRANSCRIPT_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(template, tokenizer_file)
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (row for tree in trees for row in _decode_transcripts(tree, codec)), schema
        )

    ship_package(trees.sparkSession)
    return trees.mapInArrow(decode_partition, schema)


@cache
def _get_codec(template: ChatTemplate, tokenizer_file: str) -> ChatCodec:
    """Return a cached codec, shared by all tasks on a worker."""
    return ChatCodec(template, tokenizer_file)


class _PrefixTreeBuilder:
    """Builds a prefix tree from sorted conversations, so it only branches from the latest path."""

    def __init__(self) -> None:
        self.row = {
            name: []
            for name in ("token_ids", "loss_mask", "position_ids", "nodes", "members")
        }
        self._path: list[tuple[dict, int]] = []

    def shared_turns(self, turns: list[dict]) -> int:
        """Return the number of leading turns that are already in the tree."""
        matches = [turn == path_turn for turn, (path_turn, _) in zip(turns, self._path)]
        return [*matches, False].index(False)

    def add(
        self, conversation: dict, encoded: list[tuple[list[int], list[bool]]]
    ) -> None:
        """Add a conversation, given the encoded turns that follow its shared prefix."""
        turns = conversation["turns"]
        nodes = self.row["nodes"]
        del self._path[len(turns) - len(encoded) :]
        for turn, (ids, loss_mask) in zip(turns[len(self._path) :], encoded):
            ancestors = (
                _get_attention_intervals(nodes[self._path[-1][1]]) if self._path else []
            )
            prefix_length = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            start = len(self.row["token_ids"])
            self.row["token_ids"] += ids
            self.row["loss_mask"] += loss_mask
            self.row["position_ids"] += range(prefix_length, prefix_length + len(ids))
            self._path.append((turn, len(nodes)))
            end = start + len(ids)
            nodes.append(
                {"start": start, "end": end, "conversations": 0, "ancestors": ancestors}
            )
        for _, node_index in self._path:
            nodes[node_index]["conversations"] += 1
        self.row["members"].append(
            {"conv_id": conversation["conv_id"], "last_node": node_index}
        )


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the intervals that a node's last token attends to, merging adjacent ones."""
    intervals = node["ancestors"]
    if intervals and intervals[-1]["end"] == node["start"]:
        return [*intervals[:-1], {"start": intervals[-1]["start"], "end": node["end"]}]
    return [*intervals, {"start": node["start"], "end": node["end"]}]


def _build_trees(
    conversations: Iterable[dict], codec: ChatCodec, max_tokens: int
) -> Iterator[dict]:
    tree = _PrefixTreeBuilder()
    for conversation in conversations:
        turns = conversation["turns"]
        n_shared = tree.shared_turns(turns)
        encoded = [codec.encode_turn(**turn) for turn in turns[n_shared:]]
        new_size = len(tree.row["token_ids"]) + sum(len(ids) for ids, _ in encoded)
        is_full = (encoded and new_size > max_tokens) or len(
            tree.row["members"]
        ) == MAX_TREE_MEMBERS
        if tree.row["members"] and (is_full or not n_shared):
            yield tree.row
            tree = _PrefixTreeBuilder()
            encoded = [codec.encode_turn(**turn) for turn in turns[:n_shared]] + encoded
        tree.add(conversation, encoded)
    if tree.row["members"]:
        yield tree.row


def _decode_transcripts(tree: pa.StructScalar, codec: ChatCodec) -> Iterator[dict]:
    tokens, loss_mask, positions = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask", "position_ids")
    )
    nodes = tree["nodes"].as_py()

    @cache
    def decode_path(last_node: int) -> dict:
        attended = np.concatenate(
            [
                np.arange(s["start"], s["end"])
                for s in _get_attention_intervals(nodes[last_node])
            ]
        )
        if not np.array_equal(positions[attended], np.arange(len(attended))):
            raise ValueError(
                "a tree's position ids don't follow its attention intervals"
            )
        return _decode_conversation(tokens[attended], loss_mask[attended], codec)

    for member in tree["members"].as_py():
        yield {"conv_id": member["conv_id"], **decode_path(member["last_node"])}


def _decode_conversation(
    tokens: np.ndarray, loss_mask: np.ndarray, codec: ChatCodec
) -> dict:
    """Decode one conversation. Each marker is followed by a role, a text or nothing."""
    template = codec.template
    fields = []
    formatted = []
    loss_parts = []
    for start, end in pairwise(
        [*np.flatnonzero(tokens >= codec.first_marker), len(tokens)]
    ):
        marker = template.markers[tokens[start] - codec.first_marker]
        ids = tokens[start + 1 : end]
        field_mask = loss_mask[start + 1 : end]
        escaped = codec.decode(ids.tolist())
        loss_text = (
            escaped if field_mask.all() else codec.decode(ids[field_mask].tolist())
        )
        fields.append(template.unescape(escaped))
        formatted += marker, escaped
        loss_parts += marker if loss_mask[start] else "", template.unescape(loss_text)
    turns = [
        {"role": role, "text": text} for role, text in zip(fields[0::3], fields[1::3])
    ]
    return {
        "turns": turns,
        "formatted": "".join(formatted),
        "loss_text": "".join(loss_parts),
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
