"""Audits of how roster data quality issues and roster policies affect the reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    when,
    xxhash64,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.rules import CommissionRule, RosterPolicy, is_on_roster
from tenurebook.operators.facts import with_deal_counts
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.large_groups import with_group_aggregates
from tenurebook.operators.reports import NAME_COLUMNS, SUMMARY_KEYS, count_detail_rows
from tenurebook.operators.roster import (
    AGENT_MONTH_KEY,
    COMPUTED_TENURE,
    RECORDED_TENURE,
    ROSTER_RENAMES,
)
from tenurebook.sources.workspace import materialize


def roster_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents listed more than once in a month, and the surplus detail rows that this causes.

    A ``variant_count`` of 1 means that the rows are exact repeats.
    """
    data = SalesData(spark, data_dir)
    agents = data.roster().drop(COMPUTED_TENURE, "experience", "old_experience")
    # Find duplicate keys first so that only their rows need a full-row comparison.
    duplicate_keys = agents.groupBy(*AGENT_MONTH_KEY).count().filter(col("count") > 1)
    conflicts = (
        lookup_join(agents, materialize(duplicate_keys), AGENT_MONTH_KEY, "left_semi")
        .groupBy(agents.columns)
        .count()
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variant_count"),
            count_distinct("city_name").alias("city_count"),
        )
    )
    counts = with_deal_counts(conflicts, data.activity(CommissionRule.STRICT)).drop(
        "active"
    )
    return counts.withColumn("surplus_rows", (col("row_count") - 1) * col("deal_count"))


def roster_policy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent-months eligible under only one roster policy, with their deal counts."""
    data = SalesData(spark, data_dir)
    sales = RosterPolicy.SALES.value
    strict = RosterPolicy.STRICT.value
    gaps = (
        data.table("employees")
        .withColumns({policy.value: _is_eligible(policy) for policy in RosterPolicy})
        .filter(col(sales) | col(strict))
        .withColumnsRenamed(ROSTER_RENAMES)
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            when(~bool_or(strict), sales)
            .when(~bool_or(sales), strict)
            .alias("only_on"),
            F.min("employee_work_status").alias("work_status"),
            F.min("department_name").alias("department_name"),
            bool_or("employee_group_0").eqNullSafe(True).alias("group_0"),
        )
        .filter(col("only_on").isNotNull())
    )
    return with_deal_counts(gaps, data.activity(CommissionRule.STRICT)).drop("active")


def tenure_band_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster row counts and tenure gaps by month, recorded band and computed band."""
    tenure_gap = col(RECORDED_TENURE).cast("long") - col(COMPUTED_TENURE)
    # The window runs after aggregation, so each partition has at most 16 rows.
    month_total = F.sum(count("*")).over(Window.partitionBy("date_slice"))
    agents = SalesData(spark, data_dir).roster()
    return agents.groupBy("date_slice", "experience", "old_experience").agg(
        count("*").alias("row_count"),
        (count("*") / month_total).alias("month_share"),
        avg(tenure_gap).alias("mean_gap"),
        F.max(F.abs(tenure_gap)).alias("max_abs_gap"),
    )


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary rows, across all months, that merge same-name agents, split by agent."""
    data = SalesData(spark, data_dir)
    facts = data.facts(CommissionRule.STRICT)
    group_keys = ["date_slice", *SUMMARY_KEYS]
    counts = count_detail_rows(
        facts, _filter_name_collisions(data.roster()), ["city_name"], NAME_COLUMNS
    )
    deal_counts = counts.select(
        *group_keys, "rieltor_id", col("pairs").alias("deal_count")
    )
    return with_group_aggregates(
        deal_counts,
        group_keys,
        group_deals=F.sum("deal_count"),
        group_agents=count("*"),
    ).filter(col("group_agents") > 1)


def _filter_name_collisions(agents: DataFrame) -> DataFrame:
    """Return the few candidate roster rows whose name hash matches another agent's."""
    hashed = agents.select(*AGENT_MONTH_KEY, *NAME_COLUMNS).withColumn(
        "names", xxhash64("date_slice", *NAME_COLUMNS)
    )
    is_shared = F.min("rieltor_id") != F.max("rieltor_id")
    shared_hashes = (
        hashed.groupBy("names").agg(is_shared.alias("several")).filter(col("several"))
    )
    return lookup_join(hashed, materialize(shared_hashes), ["names"], "left_semi")


def _is_eligible(policy: RosterPolicy) -> Column:
    return is_on_roster(policy).eqNullSafe(True)
