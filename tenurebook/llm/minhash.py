"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Here each text gets m groups of three
minhashes, each hashed to a *half key*, and every pair of groups forms a table (Andoni and Indyk,
"Efficient algorithms for substring near neighbor problem", 2006). At similarity 0.8, 72 minhashes
give 276 tables of six, for which standard banding would compute 1,656.

Texts that share a bucket in any table are candidates. All candidates are resolved without
materializing the candidate pairs:

1. Identical shingle sets are deduplicated into one *node*.
2. Each node is assigned to the most central node in its buckets, its *hub*. Nodes with the same hub
   are verified together, in bounded-size blocks that each get a replica of the hub.
3. A bucket is resolved if it falls within one block or its nodes are all connected. In the other
   buckets, nodes with too many unique shingles to reach the threshold are pruned.
4. The remaining nodes are compared in *cells* of two blocks, and the resulting edges are merged
   into connected components.

Near-identical texts share the same few hundred buckets, so nodes already known to belong together
are emitted once per bucket, as a bounded-size group.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tenurebook.llm import shingles
from tenurebook.llm.relational import (
    DOCUMENT_KEY,
    hint_text_join,
    select_versioned_docs,
    with_findings,
)
from tenurebook.llm.shingles import SimilarityConfig
from tenurebook.llm.tasks import map_texts
from tenurebook.operators.components import connected_components
from tenurebook.operators.joins import lookup_join, shuffle_join
from tenurebook.sources.workspace import ScratchTables, materialize

# Target nodes per block, with each node weighted by ceil(n_shingles / SHINGLES_PER_NODE).
BLOCK_NODES = 500
SHINGLES_PER_NODE = 1000

# Identifies a cluster of connected nodes within one block.
CLUSTER_KEY = ["block", "root"]


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and A to Z are lowercased. The component id is the smallest
    document id among transitively connected near duplicates, and that document is kept.

    A null or blank text has no shingles and forms its own component; a text shorter than a shingle
    counts as one shingle. Texts are never truncated. A row with a null id matches nothing, has a
    null component and is kept. Duplicate rows get the same result, and different texts with the
    same id are separate documents. Existing columns with the three output names are overwritten;
    all others pass through. Empty input produces empty output.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        component = result["keeper"]["doc_id"]
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component,
            "kept": component.eqNullSafe(col("doc_id")),
        }

    return with_findings(
        docs, _select_representatives(docs, config, block_nodes), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component, even if that row is duplicated."""
    representatives = _select_representatives(docs, config, BLOCK_NODES).filter(
        col("keeper") == struct(*DOCUMENT_KEY)
    )
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    annotated = with_findings(
        wrapped, representatives, lambda result: {"found": result}
    )
    annotated = annotated.select("row", "found.*")
    deduplicated = annotated.filter(col("repeats") > 1).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return (
        annotated.filter(col("repeats") == 1).unionByName(deduplicated).select("row.*")
    )


def _select_representatives(
    docs: DataFrame, config: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return ``n_shingles``, row count ``repeats`` and representative ``keeper`` per document."""
    texts = select_versioned_docs(docs)
    with ScratchTables() as scratch:
        signatures = scratch.write(
            map_texts(texts, partial(shingles.sign, config), shingles.SIGNATURE_SCHEMA)
        )
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        nodes = scratch.write(
            signatures.filter(is_eligible)
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min(struct(*DOCUMENT_KEY)).alias("first"),
                first("halves").alias("halves"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = _ComponentSearch(config, block_nodes, scratch).components(
            nodes, texts
        )
        min_keys = components.groupBy("component").agg(F.min("first").alias("keeper"))
        assigned = shuffle_join(components, min_keys, ["component"]).select(
            "fingerprint", "keeper"
        )
        fingerprints = nodes.select("fingerprint", "first")
        representatives = fingerprints.join(
            assigned.hint("merge"), "fingerprint", "left"
        )

        join_key = when(is_eligible, col("fingerprint")).alias("fingerprint")
        doc_counts = signatures.groupBy(*DOCUMENT_KEY, "n_shingles", join_key).count()
        return materialize(
            shuffle_join(doc_counts, representatives, ["fingerprint"], "left").select(
                *DOCUMENT_KEY,
                "n_shingles",
                col("count").alias("repeats"),
                coalesce("keeper", "first", struct(*DOCUMENT_KEY)).alias("keeper"),
            )
        )


def _lsh_bucket_keys(halves: Column) -> Column:
    """Hash every pair of a node's sorted half keys into an LSH bucket key."""

    def hash_with_preceding(half: Column, position: Column) -> Column:
        return transform(
            F.slice(halves, 1, position), lambda other: xxhash64(half, other)
        )

    return flatten(transform(halves, hash_with_preceding))


def _explode_buckets(
    nodes: DataFrame, group_cols: list[Column | str], *aggs: Column
) -> DataFrame:
    """Return one row per node group and distinct ``bucket``. Groups must be bounded in size."""
    groups = nodes.groupBy(*group_cols).agg(
        collect_list("shared_halves").alias("keys"), *aggs
    )
    distinct_buckets = array_distinct(flatten(transform("keys", _lsh_bucket_keys)))
    return groups.withColumn("bucket", explode(distinct_buckets)).drop("keys")


def _join_bucket_members(
    nodes: DataFrame, targets: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each node to the ``targets`` rows in its group whose ``buckets`` overlap its own."""
    with_buckets = nodes.withColumn("own", _lsh_bucket_keys(col("shared_halves")))
    joined = shuffle_join(with_buckets, targets, join_keys)
    return joined.filter(arrays_overlap("own", "buckets")).drop("own", "buckets")


class _ComponentSearch:
    """Finds connected components of near-duplicate nodes from their MinHash signatures."""

    def __init__(
        self, config: SimilarityConfig, block_nodes: int, scratch: ScratchTables
    ) -> None:
        self._likeness = config
        self._block_nodes = block_nodes
        self._keep = scratch.write

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes that have a candidate match, with their ``component``."""
        members = self._keep(self._members(nodes, texts))
        hubs = members.withColumn("hub", col("node")).withColumnRenamed("block", "home")
        hub_replicas = shuffle_join(
            members.select("hub", "block").distinct(), hubs, ["hub"]
        )
        cells = members.withColumn("home", col("block")).unionByName(
            hub_replicas.filter(col("block") != col("home"))
        )
        verified = self._verify(cells.withColumn("root", col("node")), "block")
        originals = verified.filter(col("block") == col("home"))
        clusters = self._keep(
            originals.withColumn("root", col("merged")).drop("merged", "home")
        )

        # A hub can be a root in a block it was replicated to, yet have another root in its own.
        roots = clusters.select(col("root").alias("node")).distinct().hint("merge")
        hub_edges = clusters.join(roots, "node", "left_semi").select("node", "root")
        edges = hub_edges.union(self._links_between_blocks(clusters, members)).toDF(
            "a", "b"
        )
        labels = connected_components(self._keep(edges.filter(col("a") != col("b"))))
        labelled = shuffle_join(
            clusters, labels.toDF("root", "component"), ["root"], "left"
        )
        return labelled.withColumn("component", coalesce("component", "root"))

    @staticmethod
    def _shared_halves(nodes: DataFrame) -> DataFrame:
        """Return the half keys each node shares with others. Only these can form a shared bucket.

        ``centrality`` counts a node's half-key matches. Among copies, the original scores highest.
        """
        halves = nodes.select("node", explode("halves").alias("half"))
        shared = halves.groupBy("half").count().filter(col("count") > 1)
        return (
            shuffle_join(halves, shared, ["half"])
            .groupBy("node")
            .agg(
                sort_array(collect_list("half")).alias("shared_halves"),
                F.sum("count").alias("centrality"),
            )
            .filter(size("shared_halves") > 1)
        )

    @staticmethod
    def _with_leaders(probes: DataFrame) -> DataFrame:
        """Add ``best``: another node that is most central for two of a node's half keys, if any."""
        halves = probes.select(
            "centrality", "node", explode("shared_halves").alias("half")
        )
        leaders = halves.groupBy("half").agg(
            F.max(struct("centrality", "node")).alias("best")
        )
        ranked = col("ranked")
        repeated_leaders = F.filter(
            ranked, lambda leader, i: leader == get(ranked, i + 1)
        )
        other_leader = when(col("node") != col("best.node"), col("best"))
        return (
            shuffle_join(halves, leaders, ["half"])
            .groupBy("centrality", "node")
            .agg(
                sort_array(collect_list("half")).alias("shared_halves"),
                sort_array(collect_list(other_leader), asc=False).alias("ranked"),
            )
            .select(
                "centrality",
                "node",
                "shared_halves",
                get(repeated_leaders, 0).alias("best"),
            )
        )

    def _hubs(self, probes: DataFrame) -> DataFrame:
        """Assign a ``hub`` to each node sharing a bucket. Followers are proxies for their leader."""
        with_leaders = self._keep(self._with_leaders(probes))
        followers = with_leaders.filter(col("best").isNotNull())
        leaderless = with_leaders.filter(col("best").isNull()).select(
            struct("centrality", "node").alias("best"),
            explode(_lsh_bucket_keys(col("shared_halves"))).alias("bucket"),
        )
        # A leader's centrality bounds its follower count, since each follower adds at least two.
        n_salts = ceil(col("best.centrality") / (2 * self._block_nodes))
        salt = pmod(xxhash64("node"), n_salts).alias("share")
        entries = leaderless.unionByName(
            _explode_buckets(followers, ["best", salt]).drop("share")
        )
        buckets = entries.groupBy("bucket").agg(
            F.max("best").alias("best"), count("*").alias("size")
        )
        shared_buckets = buckets.filter(col("size") > 1)
        matches = shuffle_join(
            leaderless.select("best.node", "bucket"), shared_buckets, ["bucket"]
        )
        hub_candidates = matches.select("node", "best").union(
            followers.select("node", "best")
        )
        return hub_candidates.groupBy("node").agg(F.max("best")["node"].alias("hub"))

    def _members(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes that have a ``hub``, each with its ``block`` and one ``text``."""
        probes = self._keep(self._shared_halves(nodes))
        with_hubs = self._hubs(probes).join(nodes.hint("merge"), "node")
        followers = self._keep(with_hubs.join(probes.hint("merge"), "node"))
        with_blocks = self._in_blocks(followers, col("hub")).select("*", "first.*")
        with_texts = lookup_join(texts, hint_text_join(with_blocks), DOCUMENT_KEY)
        return with_texts.drop(*DOCUMENT_KEY).dropDuplicates(["node"])

    def _in_blocks(self, nodes: DataFrame, group_key: Column) -> DataFrame:
        """Assign each node a ``block`` by group, salting oversized groups to split them."""
        weight = F.sum(ceil(col("n_shingles") / SHINGLES_PER_NODE))
        n_salts = ceil(weight / self._block_nodes).alias("shares")
        groups = nodes.groupBy(group_key.alias("group")).agg(n_salts)
        oversized = groups.filter(col("shares") > 1)
        joined = shuffle_join(
            nodes.withColumn("group", group_key), oversized, ["group"], "left"
        )
        block = xxhash64("group", pmod(xxhash64("node"), col("shares")))
        return joined.withColumn("block", block).drop("group", "shares")

    def _verify(self, cells: DataFrame, key: str) -> DataFrame:
        verify = partial(shingles.verify_cell, self._likeness)
        schema = f"{cells.drop('halves', 'text').schema.toDDL()}, merged long"
        return cells.groupBy(key).applyInArrow(lambda cell: verify(cell), schema)

    def _links_between_blocks(
        self, clusters: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return edges between roots connected by candidates that never shared a block."""
        probes = clusters.select(
            "node", "hub", *CLUSTER_KEY, "n_shingles", "shared_halves"
        )
        aggs = collect_set("bucket").alias("buckets"), F.min("smallest").alias(
            "smallest"
        )
        unresolved_buckets = self._unsettled(probes).groupBy(CLUSTER_KEY).agg(*aggs)
        unresolved = hint_text_join(
            _join_bucket_members(probes, unresolved_buckets, CLUSTER_KEY)
        )
        with_texts = self._keep(members.select("node", "text").join(unresolved, "node"))
        if with_texts.isEmpty():
            return with_texts.select("root", "node")
        candidates = self._keep(self._with_a_chance(with_texts))
        if candidates.isEmpty():
            return candidates.select("root", "node")

        # Nodes merged with their hub need no mutual comparison, so the rest get separate blocks.
        candidates = candidates.withColumn("home", col("block"))
        merged_with_hub = col("root") == col("hub")
        unmerged = self._in_blocks(candidates.filter(~merged_with_hub), xxhash64("hub"))
        with_blocks = self._keep(
            candidates.filter(merged_with_hub).unionByName(unmerged)
        )
        cell_assignments = (
            _join_bucket_members(with_blocks, self._meetings(with_blocks), ["block"])
            .filter(~col("root").eqNullSafe(col("other_root")))
            .select("node", "root", "cell")
            .distinct()
        )
        signatures = members.select("node", "centrality", "halves", "text")
        cells = signatures.join(hint_text_join(cell_assignments), "node")
        return self._verify(cells, "cell").select("root", "merged")

    def _meetings(self, nodes: DataFrame) -> DataFrame:
        """Collect unresolved ``buckets`` by block, ``cell`` and the other block's sole root, if any."""
        aggs = (
            when(F.min(name) == F.max(name), F.min(name)) for name in ("home", "root")
        )
        entries = (
            _explode_buckets(nodes, [*CLUSTER_KEY, "home"])
            .groupBy("bucket", "block")
            .agg(*aggs)
        )
        left = self._keep(entries.toDF("bucket", "block", "home", "root"))
        right = left.toDF("bucket", "other", "other_home", "other_root")
        resolved = (col("home") == col("other_home")) | (
            col("root") == col("other_root")
        )
        cell = xxhash64(least("block", "other"), greatest("block", "other")).alias(
            "cell"
        )
        return (
            shuffle_join(left, right, ["bucket"])
            .filter(~resolved.eqNullSafe(True))
            .groupBy("block", cell, "other_root")
            .agg(collect_set("bucket").alias("buckets"))
        )

    @staticmethod
    def _unsettled(nodes: DataFrame) -> DataFrame:
        """Return each cluster's buckets spanning blocks and roots, with the ``smallest`` set size."""
        entries = _explode_buckets(
            nodes, CLUSTER_KEY, F.min("n_shingles").alias("n_shingles")
        )
        is_unresolved = (F.min("block") != F.max("block")) & (
            F.min("root") != F.max("root")
        )
        buckets = entries.groupBy("bucket").agg(
            is_unresolved.alias("spans"), F.min("n_shingles").alias("smallest")
        )
        return shuffle_join(entries, buckets.filter("spans").drop("spans"), ["bucket"])

    def _with_a_chance(self, candidates: DataFrame) -> DataFrame:
        """Keep nodes that would reach the threshold if one node had all their shared shingles."""
        count_postings = partial(shingles.count_holders, self._likeness)
        unique_counts = (
            candidates.select("block", "node", "text")
            .groupBy("block")
            .applyInArrow(lambda block: count_postings(block), shingles.POSTING_SCHEMA)
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("node")
            .count()
        )
        max_overlap = col("n_shingles") - coalesce("count", lit(0))
        min_union = col("n_shingles") + greatest("smallest", max_overlap) - max_overlap
        numer, denom = self._likeness.ratio
        joined = candidates.drop("text").join(
            unique_counts.hint("merge"), "node", "left"
        )
        return joined.filter(denom * max_overlap >= numer * min_union).drop(
            "count", "smallest"
        )
