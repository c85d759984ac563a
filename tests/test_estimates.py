"""Test sketch estimates against exact counts, and the audit sample's size, bias and determinism."""

from collections import defaultdict
from statistics import mean

import pytest

from tenurebook.plans.estimates.sampling import deal_audit_sample
from tenurebook.plans.estimates.summaries import (
    estimate_agent_counts,
    approx_active_agents,
)
from tests.comparing import assert_same_table, query_shared_relations, to_tuples
from tests.rows import NOVEMBER, OCTOBER, deal, values

EXACT_AGENT_COUNTS = """
    WITH facts AS (
        SELECT date_slice, rieltor_id, unnest(['city', 'company']) AS level,
            unnest([city_name, NULL]) AS city_name
        FROM base_facts SEMI JOIN history USING (date_slice)
        WHERE classed AND rieltor_id IS NOT NULL
    )
    SELECT DISTINCT
        date_slice, level, city_name,
        count(DISTINCT rieltor_id) OVER (series RANGE CURRENT ROW) AS month_agents,
        count(DISTINCT rieltor_id) OVER (series RANGE INTERVAL 11 MONTH PRECEDING)
            AS trailing_agents
    FROM facts
    WINDOW series AS (PARTITION BY level, city_name ORDER BY date_slice)
"""


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_agent_counts_are_exact_below_sketch_capacity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = query_shared_relations(data_dir, EXACT_AGENT_COUNTS)
    assert_same_table(approx_active_agents(spark, data_dir), expected)


def test_saturated_sketches_bound_size_and_error_and_ignore_duplicates(
    spark, data_with, out_dir
):
    deals = [deal(agent_id, OCTOBER) for agent_id in range(40_000)]
    deals += [deal(agent_id, NOVEMBER) for agent_id in range(30_000, 60_000)]
    estimates = values(approx_active_agents(spark, data_with(deals=deals), out_dir))
    exact_counts = {OCTOBER: (40_000, 40_000), NOVEMBER: (30_000, 60_000)}
    assert len(estimates) == 4
    for month, _, _, *counts in estimates:
        assert counts == pytest.approx(exact_counts[month], rel=0.05)

    sketches_df = spark.read.parquet(f"{out_dir}/agent_sketches")
    assert max(map(len, values(sketches_df, "agents"))) < 66_000
    assert values(estimate_agent_counts(sketches_df)) == estimates
    duplicated_dir = data_with(deals=deals[::-1] + deals[::3])
    assert values(approx_active_agents(spark, duplicated_dir)) == estimates


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_stratified_sample_meets_quotas_without_bias(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    strata = query_shared_relations(
        data_dir,
        "SELECT date_slice, city_name, list(DISTINCT deal_id) AS ids FROM local_facts GROUP BY ALL",
    )
    strata = {(month, city): sorted(ids) for month, city, ids in to_tuples(strata)}
    sampled_ids, positions = defaultdict(list), []
    for month, city, sample_no, deal_id, stratum_size in values(
        deal_audit_sample(spark, data_dir)
    ):
        sampled_ids[month, city].append(deal_id)
        assert (sample_no, stratum_size) == (
            len(sampled_ids[month, city]),
            len(strata[month, city]),
        )
        positions.append((strata[month, city].index(deal_id) + 0.5) / stratum_size)
    for stratum, deal_ids in strata.items():
        assert sampled_ids[stratum] == sorted(set(sampled_ids[stratum]))
        assert len(sampled_ids[stratum]) == -(-len(deal_ids) // 50)
    assert mean(positions) == pytest.approx(0.5, abs=0.03)


def test_sample_depends_only_on_distinct_deals_and_seed(spark, data_with):
    deals = [deal(deal_id=deal_id) for deal_id in range(50_001)]
    data_dir = data_with(deals=deals)
    sample = values(deal_audit_sample(spark, data_dir), "deal_id")
    assert len(sample) == 1001
    assert mean(sample) == pytest.approx(25_000, rel=0.06)
    reordered_dir = data_with(deals=deals[::-1] + deals[:100] * 50)
    assert values(deal_audit_sample(spark, reordered_dir), "deal_id") == sample
    assert values(deal_audit_sample(spark, data_dir, seed=1), "deal_id") != sample
