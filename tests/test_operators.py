"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from functools import reduce
from operator import or_
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tenurebook.operators import components
from tenurebook.operators.components import connected_components
from tenurebook.operators.edit_distance import fuzzy_join
from tenurebook.operators.joins import lookup_join, many_to_many_join
from tenurebook.operators.large_groups import (
    with_group_row_number,
    with_group_aggregates,
)
from tenurebook.operators.partners import count_partners, get_shared_deal_agents
from tenurebook.operators.quantiles import build_histogram, summarize_histogram
from tenurebook.plans.networks.deal_networks import MAX_CITIES, city_referral_rank
from tenurebook.sources.workspace import materialize
from tests.comparing import (
    assert_same_table,
    plan_of,
    query_shared_relations,
    to_tuples,
)
from tests.rows import NOVEMBER, OCTOBER, commission, employee, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END")
    return spark.range(0, 60_000, numPartitions=32).withColumn("key", key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, value string")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def largest_task_share(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_hot_and_null_keys_with_aggregated_lookup(
    spark, configure, skewed
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    totals_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    joined_df = lookup_join(skewed, totals_df, ["key"], "left").filter(
        "coalesce(total, 0) + id >= 0"
    )
    assert largest_task_share(joined_df) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_distributes_duplicate_hot_key_rows_from_single_file(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    duplicates_df = materialize(
        spark.range(0, 600_000, numPartitions=1).select(lit(7).alias("key"))
    )
    assert largest_task_share(duplicates_df) == 1
    assert (
        largest_task_share(
            many_to_many_join(duplicates_df, spark.range(99).toDF("key"), ["key"])
        )
        < 0.1
    )


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_emits_each_pair_once_with_hot_keys_on_both_sides(
    spark, skewed
):
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE id END")
    right_df = spark.range(0, 1500, numPartitions=8).select(
        key.alias("key"), col("id").alias("no")
    )
    joined_df = many_to_many_join(skewed, right_df, ["key"])
    checksum = [count("*"), bit_xor(xxhash64("id", "no"))]
    assert joined_df.columns == ["key", "id", "no"]
    assert (
        joined_df.agg(*checksum).first()
        == skewed.join(right_df, "key").agg(*checksum).first()
    )


@pytest.mark.parametrize("join", [lookup_join, many_to_many_join])
def test_small_file_with_many_duplicate_rows_is_not_broadcast(spark, skewed, join):
    duplicates_df = materialize(spark.range(3_000_000).select(lit(5000).alias("key")))
    plan = plan_of(join(skewed, duplicates_df, ["key"]))
    assert "SortMergeJoin Inner" in plan and "Broadcast" not in plan


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_group_aggregates_match_window_including_null_keys(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_table(
        with_group_aggregates(skewed, ["key"], total=F.sum("id")), expected_df.toArrow()
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_on_struct_key_matches_null_fields(skewed):
    month = when(col("key") == 0, lit(NOVEMBER))
    df = skewed.withColumn(
        "key", struct(month.alias("month"), col("key").cast("string"))
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert values(joined_df, "id") == values(df, "id")


def test_group_row_number_matches_window_across_partitions(configure, skewed):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = skewed.select(struct("key").alias("group"), xxhash64("id").alias("lot"))
    expected = row_number().over(Window.partitionBy("group").orderBy("lot"))
    numbered_df = with_group_row_number(df, "group", ["lot"], "number").withColumn(
        "expected", expected
    )
    assert (
        numbered_df.filter("number = expected").count()
        == df.count()
        == numbered_df.count()
    )


def test_percentile_on_exact_boundary_returns_lower_value(spark):
    df = spark.range(1, 21).withColumn("group", lit(1))
    histogram_df = build_histogram(df, ["group"], "id")
    percentiles = {"p50": 50, "p95": 95, "p96": 96}
    assert values(summarize_histogram(histogram_df, ["group"], "id", percentiles)) == [
        (1, 10, 19, 20)
    ]


def reference_components(edges):
    neighbours = defaultdict(set)
    for graph, a, b in edges:
        if a != b:
            neighbours[graph, a].add((graph, b))
            neighbours[graph, b].add((graph, a))
    all_components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        all_components.add(frozenset(component))
    return all_components


@pytest.mark.parametrize("links_per_batch", [20, 10_000])
def test_connected_components_are_labelled_by_min_node_id(
    spark, configure, monkeypatch, links_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(links_per_batch))
    monkeypatch.setattr(components, "LINKS_PER_BATCH", links_per_batch)
    rng = random.Random(0)
    edges = [("chain", node, node + 1) for node in range(-300, 300) if node != 17]
    edges += [("star", 2**62, node) for node in range(300)] * 2
    edges += [("random", rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges += [("loop", 1, 1)]
    edges_df = spark.createDataFrame(edges, "graph string, a long, b long")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.iterdir())
    labelled_nodes = values(connected_components(edges_df, ["graph"]))
    expected = reference_components(edges)
    assert labelled_nodes == sorted(
        (*node, min(members)[1]) for members in expected for node in members
    )
    assert len(set(checkpoint_dir.iterdir()) - dirs_before) == 1


@pytest.mark.parametrize("max_paired", [1, 4, 100])
def test_partner_counts_with_overlapping_large_deals(spark, max_paired):
    rng = random.Random(0)
    agents_by_deal = {
        (month, deal_id): rng.sample(range(60), rng.choice([1, 2, 2, 2, 3, 3, 8, 20]))
        for month in (OCTOBER, NOVEMBER)
        for deal_id in range(25)
    }
    partners = defaultdict(set)
    for (month, _), agents in agents_by_deal.items():
        for agent, partner in itertools.permutations(agents, 2):
            partners[month, agent].add(partner)
    rows = [
        (*key, agent)
        for key, agents in agents_by_deal.items()
        for agent in [*agents, agents[0], None]
    ]
    facts_df = spark.createDataFrame(
        rows, "date_slice date, deal_id long, rieltor_id long"
    )
    expected = sorted((*key, len(partner_ids)) for key, partner_ids in partners.items())
    assert (
        values(count_partners(get_shared_deal_agents(facts_df), max_paired)) == expected
    )


def test_partner_counts_avoid_pair_explosion_for_two_huge_deals(spark):
    agent_dfs = [spark.range(0, 200_000), spark.range(100_000, 300_000)]
    first_df, second_df = (
        df.withColumn("deal_id", lit(n)) for n, df in enumerate(agent_dfs)
    )
    facts_df = first_df.union(second_df).toDF("rieltor_id", "deal_id")
    facts_df = facts_df.withColumn("date_slice", lit(OCTOBER))
    counts_df = (
        count_partners(get_shared_deal_agents(facts_df))
        .groupBy("partner_count")
        .count()
    )
    assert values(counts_df) == [(199_999, 200_000), (299_999, 100_000)]


def test_partner_counts_when_agents_have_different_sets_of_large_deals(spark):
    rng = random.Random(0)
    agent_deals = [rng.sample(range(40), 5) for _ in range(20_000)]
    bitmaps = [
        sum(1 << n for n, deals in enumerate(agent_deals) if deal in deals)
        for deal in range(40)
    ]
    expected = [
        reduce(or_, (bitmaps[deal] for deal in deals)).bit_count() - 1
        for deals in agent_deals
    ]
    rows = [
        (OCTOBER, deal, agent)
        for agent, deals in enumerate(agent_deals)
        for deal in deals
    ]
    facts_df = spark.createDataFrame(
        rows, "date_slice date, deal_id long, rieltor_id long"
    )
    counts_df = count_partners(materialize(get_shared_deal_agents(facts_df)))
    assert values(counts_df, "rieltor_id", "partner_count") == list(enumerate(expected))


def reference_pagerank(edges):
    """Compute weighted PageRank by power iteration, with enough iterations to converge."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    transitions = np.where(weights.sum(axis=0) > 0, weights, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = (
            0.15 / len(nodes) + 0.85 * (transitions / transitions.sum(axis=0)) @ scores
        )
    return list(
        zip(nodes, scores, weights.sum(axis=1), weights.sum(axis=0), strict=True)
    )


def assert_ranks(result_df, edges, tolerance):
    expected = [
        (node, pytest.approx(score, abs=tolerance), *weights)
        for node, score, *weights in reference_pagerank(edges)
    ]
    assert values(result_df) == expected


def test_city_referral_rank_with_dangling_and_unreachable_nodes(spark, data_with):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("b", "a", 1), ("d", "c", 5)]
    data_dir = data_with(
        cities=[{"city_id": ord(city), "city_name": city} for city in "abcde"],
        employees=[employee(ord(city), city_name=city) for city in "abcde"],
        interregional_commissions=[
            commission(ord(home), city_name=city)
            for home, city, n in edges
            for _ in range(n)
        ],
    )
    assert_ranks(city_referral_rank(spark, data_dir), edges, 1e-12)


def test_city_referral_rank_rejects_too_many_cities(spark, data_with):
    cities = [
        {"city_id": city_id, "city_name": str(city_id)}
        for city_id in range(MAX_CITIES + 1)
    ]
    with pytest.raises(ValueError, match="city directory"):
        city_referral_rank(spark, data_with(cities=cities))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_city_referral_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = query_shared_relations(
        data_dir,
        """
        SELECT home_city, city_name, count(*)
        FROM strict_facts JOIN agent_months USING (date_slice, rieltor_id)
        SEMI JOIN cities USING (city_name)
        WHERE source = 'interregional' AND home_city <> city_name
          AND home_city IN (SELECT city_name FROM cities)
        GROUP BY ALL
        """,
    )
    assert_ranks(city_referral_rank(spark, data_dir), to_tuples(edges), 1e-11)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j + 1] + 1, costs[j] + 1, prev[j] + (left_char != right_char))
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("aя🏠", k=rng.randrange(10))) for _ in range(200)}
    )
    df = spark.createDataFrame([(word,) for word in words], "text string")
    distances = [
        (*pair, edit_distance(*pair)) for pair in itertools.product(words, words)
    ]
    matches_df = fuzzy_join(df, df.toDF("name"), max_edits)
    assert values(matches_df, "text", "name", "distance") == [
        d for d in distances if d[2] <= max_edits
    ]
