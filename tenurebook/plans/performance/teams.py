"""Sales performance by manager and top agent rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    last,
    lit,
    posexplode,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.aggregates import sum_if
from tenurebook.functions.tenure import NEWCOMER_BAND
from tenurebook.operators.large_groups import with_group_aggregates
from tenurebook.operators.roster import AGENT_MONTH_KEY

# Management levels, top down. Each level below the company adds a manager id to the grouping key.
LEVELS = ("company", "hrm", "hsd", "msd")
MANAGER_IDS = ("hrm_id", "hsd_id", "msd_id")


def management_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly headcount, newcomers and deals at every level from team to company.

    An agent in two teams counts in both, but only once in a shared parent unit. ``level``
    distinguishes a subtotal from a unit with no manager, since both have a null id.
    """
    assignments = SalesData(spark, data_dir).seats_with_deals(
        *MANAGER_IDS, "experience"
    )
    team_keys = ["date_slice", *MANAGER_IDS]
    depth_columns = {
        "agent_from": _first_counted_depth(lit(True)),
        "newcomer_from": _first_counted_depth(col("experience") == NEWCOMER_BAND),
    }
    # Pre-aggregate by team so that only the team totals are exploded across levels.
    team_totals = (
        assignments.withColumns(depth_columns)
        .select(*team_keys, *depth_columns, "deal_count")
        .hint("rebalance", *team_keys)
        .groupBy(*team_keys, *depth_columns)
        .agg(
            count("*").alias("seats"),
            count_if(col("deal_count") > 0).alias("active"),
            F.sum("deal_count").alias("deals"),
        )
    )
    rollup_ids = {
        manager: when(col("depth") > position, col(manager))
        for position, manager in enumerate(MANAGER_IDS)
    }
    is_counted = col("depth") >= col("agent_from")
    unit_totals = (
        team_totals.select("*", posexplode(lit(list(LEVELS))).alias("depth", "level"))
        .withColumns(rollup_ids)
        .groupBy("date_slice", "level", *MANAGER_IDS)
        .agg(
            sum_if("seats", is_counted).alias("roster_agents"),
            sum_if("seats", col("depth") >= col("newcomer_from")).alias("newcomers"),
            sum_if("active", is_counted).alias("active_agents"),
            sum_if("deals", is_counted).alias("deal_count"),
        )
    )
    return unit_totals.withColumn(
        "active_share", col("active_agents") / col("roster_agents")
    )


def _first_counted_depth(is_eligible: Column) -> Column:
    """Return the minimum depth at which a row is its agent's first eligible row in a unit, or null."""
    agent_month_window = Window.partitionBy(*AGENT_MONTH_KEY).orderBy(*MANAGER_IDS)
    preceding_window = agent_month_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_ids = last(when(is_eligible, struct(*MANAGER_IDS)), ignorenulls=True).over(
        preceding_window
    )
    first_depth = when(previous_ids.isNull(), 0)
    for depth, manager in enumerate(MANAGER_IDS, start=1):
        first_depth = first_depth.when(
            ~previous_ids[manager].eqNullSafe(col(manager)), depth
        )
    return when(is_eligible, first_depth)


def team_tenure_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's quarterly ratio of actual to expected active agents for its tenure mix.

    The baseline is the company-wide share of active agents in the same month and band, so a team
    cannot score above 1 just by having more experienced agents.
    """
    assignments = SalesData(spark, data_dir).seats_with_deals("msd_id", "experience")
    baseline_keys = ["date_slice", "experience"]
    team_counts = assignments.groupBy(*baseline_keys, "msd_id").agg(
        count("*").alias("seats"), count_if("active").alias("active")
    )
    return (
        with_group_aggregates(
            team_counts, baseline_keys, norm=F.sum("active") / F.sum("seats")
        )
        .filter(col("msd_id").isNotNull())
        .groupBy(trunc("date_slice", "quarter").alias("quarter_start"), "msd_id")
        .agg(
            F.sum("seats").alias("seat_count"),
            F.sum("active").alias("active_count"),
            F.sum(col("seats") * col("norm")).alias("expected_count"),
        )
        .withColumn("score", try_divide("active_count", "expected_count"))
    )


def top_agents_by_city(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top agents by deal count per month, city and band, with their share of deals."""
    data = SalesData(spark, data_dir)
    assignments = data.seats("city_name", "experience").filter(
        col("experience").isNotNull()
    )
    group_keys = ["date_slice", "city_name", "experience"]
    active_agents = assignments.join(
        data.activity().select(*AGENT_MONTH_KEY, "deal_count"), AGENT_MONTH_KEY
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("deal_count"), "rieltor_id"
    )
    share = col("deal_count") / col("league_deals")
    return (
        with_group_aggregates(
            active_agents, group_keys, league_deals=F.sum("deal_count")
        )
        .withColumn("place", row_number().over(rank_window))
        # Filtering directly on the rank lets each task keep only its top N rows before the shuffle.
        .filter(col("place") <= places)
        .select(
            *group_keys, "place", "rieltor_id", "deal_count", share.alias("group_share")
        )
    )
