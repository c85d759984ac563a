"""Exact counts of distinct deal partners per agent and month, for deals of any size.

Nearly every deal has two or three agents, so its pairs come from a self-join. A large deal, such as
a placeholder ID shared by thousands of rows, would produce too many pairs. It is encoded as a bitmap
of its agents instead, and an agent's partners are counted from the union of their deals' bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    conv,
    count,
    getbit,
    lit,
    sort_array,
    substring,
)

from tenurebook.operators.joins import lookup_join
from tenurebook.operators.large_groups import with_group_row_number
from tenurebook.operators.roster import AGENT_MONTH_KEY
from tenurebook.sources.workspace import materialize

DEAL_KEY = ["date_slice", "deal_id"]
MAX_PAIRED_AGENTS = 16


def get_shared_deal_agents(facts: DataFrame) -> DataFrame:
    """Return the agents of each month's multi-agent deals, with deal ``size`` and ``first_agent``."""
    deal_agents = facts.select(*DEAL_KEY, "rieltor_id").dropna().distinct()
    deals = deal_agents.groupBy(*DEAL_KEY).agg(
        count("*").alias("size"), F.min("rieltor_id").alias("first_agent")
    )
    return lookup_join(deal_agents, deals.filter(col("size") > 1), DEAL_KEY)


def count_partners(
    deal_agents: DataFrame, max_paired_agents: int = MAX_PAIRED_AGENTS
) -> DataFrame:
    """Compute ``partner_count`` per month and agent from the output of ``get_shared_deal_agents``."""
    small_deals = deal_agents.filter(col("size") <= max_paired_agents).select(
        *DEAL_KEY, "rieltor_id"
    )
    pairs = (
        small_deals.join(
            small_deals.withColumnRenamed("rieltor_id", "partner"), DEAL_KEY
        )
        .filter(col("rieltor_id") != col("partner"))
        .select(*AGENT_MONTH_KEY, "partner")
        .distinct()
    )
    large_deals = deal_agents.filter(col("size") > max_paired_agents)
    if large_deals.isEmpty():
        return pairs.groupBy(*AGENT_MONTH_KEY).agg(count("*").alias("partner_count"))

    bitmaps = _LargeDealBitmaps(large_deals)
    small_deal_partners = bitmaps.without_crowd_mates(pairs).select(
        *AGENT_MONTH_KEY, lit(1).alias("partners")
    )
    partial_counts = bitmaps.partners().unionByName(small_deal_partners)
    return partial_counts.groupBy(*AGENT_MONTH_KEY).agg(
        F.sum("partners").alias("partner_count")
    )


class _LargeDealBitmaps:
    """Agent co-occurrence in large deals, as bitmaps over a month's agents in fixed-size buckets.

    A ``circle`` is a group of agents with exactly the same large deals. They share one bitmap union.
    """

    def __init__(self, large_deals: DataFrame) -> None:
        deals_by_agent = large_deals.groupBy(*AGENT_MONTH_KEY).agg(
            sort_array(collect_list("deal_id")).alias("deals")
        )
        groups = deals_by_agent.groupBy("date_slice", "deals").agg(
            F.min("rieltor_id").alias("circle")
        )
        agent_groups = lookup_join(
            deals_by_agent, groups, ["date_slice", "deals"]
        ).drop("deals")
        self.agents = materialize(
            with_group_row_number(
                agent_groups, "date_slice", ["circle", "rieltor_id"], "number"
            ).select(
                *AGENT_MONTH_KEY,
                "circle",
                bitmap_bucket_number("number").alias("bucket"),
                bitmap_bit_position("number").alias("bit"),
            )
        )
        deal_agents = lookup_join(large_deals, self.agents, AGENT_MONTH_KEY)
        deal_bitmaps = deal_agents.groupBy(*DEAL_KEY, "bucket").agg(
            bitmap_construct_agg("bit").alias("agents")
        )
        group_deals = deal_agents.filter(col("rieltor_id") == col("circle")).select(
            *DEAL_KEY, "circle"
        )
        self.met = materialize(
            lookup_join(group_deals, deal_bitmaps, DEAL_KEY)
            .groupBy("date_slice", "circle", "bucket")
            .agg(bitmap_or_agg("agents").alias("agents"))
        )

    def partners(self) -> DataFrame:
        """Count each agent's large-deal ``partners`` from their group's bitmaps, excluding the agent."""
        partner_count = (F.sum(bitmap_count("agents")) - 1).alias("partners")
        group_counts = self.met.groupBy("date_slice", "circle").agg(partner_count)
        agent_counts = lookup_join(self.agents, group_counts, ["date_slice", "circle"])
        return agent_counts.select(*AGENT_MONTH_KEY, "partners")

    def without_crowd_mates(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that share no large deal, and so aren't counted by ``partners``."""
        partner_bits = self.agents.drop("circle").withColumnRenamed(
            "rieltor_id", "partner"
        )
        pairs = lookup_join(
            pairs,
            self.agents.select(*AGENT_MONTH_KEY, "circle"),
            AGENT_MONTH_KEY,
            "left",
        )
        pairs = lookup_join(pairs, partner_bits, ["date_slice", "partner"], "left")
        pairs = lookup_join(pairs, self.met, ["date_slice", "circle", "bucket"], "left")
        byte = substring("agents", (col("bit") / 8).cast("int") + 1, 1)
        shares_large_deal = getbit(
            conv(F.hex(byte), 16, 10).cast("int"), (col("bit") % 8).cast("int")
        )
        return pairs.filter(~shares_large_deal.eqNullSafe(1))
