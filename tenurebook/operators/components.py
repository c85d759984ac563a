"""Connected components of graphs of any size and diameter.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020) until no edges remain. Each iteration removes a constant fraction of the
nodes in expectation, so even a long chain converges quickly. Like a partial aggregate, each task
first rewrites its local edges as star graphs, which preserves the components and saves iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tenurebook.operators.joins import shuffle_join
from tenurebook.sources.workspace import ScratchTables, materialize

# Approximate number of edges a task processes per batch, which bounds its memory usage.
LINKS_PER_BATCH = 500_000


def connected_components(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest reachable node ID.

    ``edges`` has integer endpoints ``a`` and ``b``. The ``graph_keys`` columns identify independent
    graphs and must not be null. Self-loops and edges with a null endpoint are ignored.
    """
    graph_keys = list(graph_keys)
    with ScratchTables() as scratch:
        *lower_levels, labels = _contract_graph(edges, graph_keys, scratch)
        for level in reversed(lower_levels):
            roots = labels.select(*graph_keys, "node", "parent").toDF(
                *graph_keys, "parent", "root"
            )
            labels = shuffle_join(level, roots, [*graph_keys, "parent"], "left").select(
                *graph_keys, "node", coalesce("root", "parent").alias("parent")
            )
        component_ids = labels.groupBy(*graph_keys, "parent").agg(
            F.min("node").alias("component")
        )
        components = shuffle_join(labels, component_ids, [*graph_keys, "parent"])
        return materialize(components.select(*graph_keys, "node", "component"))


def _contract_graph(
    edges: DataFrame, graph_keys: list[str], scratch: ScratchTables
) -> list[DataFrame]:
    """Contract the graph and return one ``node``-to-``parent`` mapping per iteration."""
    levels = []
    star_edges = scratch.write(_to_star_edges(edges, graph_keys, seed=0))
    for seed in count():
        levels.append(scratch.write(_choose_parents(star_edges, graph_keys, seed)))
        edges = star_edges
        for end in ("a", "b"):
            joined = shuffle_join(
                edges, levels[-1].withColumnRenamed("node", end), [*graph_keys, end]
            )
            edges = joined.withColumn(end, col("parent")).drop("parent")
        previous_edges = star_edges
        star_edges = scratch.write(_to_star_edges(edges, graph_keys, seed + 1))
        scratch.release(previous_edges)
        if star_edges.isEmpty():
            return levels


def _random_rank(end: str, seed: int) -> Column:
    """Hash the endpoint column ``end`` to a pseudorandom rank for one iteration."""
    return xxhash64(lit(seed), end)


def _choose_parents(edges: DataFrame, graph_keys: list[str], seed: int) -> DataFrame:
    """Choose each node's parent as the lowest-ranked of the node and its neighbours."""
    rank_a = _random_rank("a", seed)
    rank_b = _random_rank("b", seed)
    min_rank_node = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy(*graph_keys, "node")
        .agg(min_by(min_rank_node, least(rank_a, rank_b)).alias("parent"))
    )


def _to_star_edges(edges: DataFrame, graph_keys: list[str], seed: int) -> DataFrame:
    """Connect each node to the lowest-ranked node reachable within a task's batch of edges."""

    # Nested functions are serialized by value, so executors don't need this package installed.
    def build_stars(batch: pd.DataFrame) -> pd.DataFrame:
        columns = [*graph_keys, "rank", "a"]
        endpoints = pd.concat(
            batch[[*graph_keys, f"rank_{e}", e]].set_axis(columns, axis=1) for e in "ab"
        )
        node_indices = endpoints.groupby(columns).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        a, b = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        star_edges = nodes[[*graph_keys, "a"]].assign(b=nodes["a"].to_numpy()[root])
        return star_edges[root != np.arange(len(nodes))]

    def process_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for frame in frames:
            buffer.append(frame)
            if sum(map(len, buffer)) >= LINKS_PER_BATCH:
                yield build_stars(pd.concat(buffer))
                buffer = []
        if buffer:
            yield build_stars(pd.concat(buffer))

    sorted_endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    valid_edges = edges.where(col("a") != col("b")).select(
        *graph_keys, *sorted_endpoints
    )
    ranked_edges = valid_edges.withColumns(
        {f"rank_{end}": _random_rank(end, seed) for end in "ab"}
    )
    return ranked_edges.mapInPandas(process_partition, valid_edges.schema)
