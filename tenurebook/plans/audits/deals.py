"""Audits of deals that reports drop, double-count or flag differently, and the rules responsible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import month_of
from tenurebook.functions.property_class import class_flags, is_classed
from tenurebook.functions.rules import (
    CommissionRule,
    is_included_in_results,
    is_interregional_fact,
    is_local_fact,
    is_on_roster,
    is_snapshot_row,
)
from tenurebook.operators.facts import INTERREGIONAL, LOCAL, filter_classified
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.roster import AGENT_MONTH_KEY


def unmatched_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classified deals dropped from the detail for having no roster row, with the reason.

    The agent's most recent prior roster month and city indicate whom to ask about the deal.
    """
    data = SalesData(spark, data_dir)
    facts = filter_classified(data.facts(CommissionRule.STRICT)).select(
        "source", "deal_id", *AGENT_MONTH_KEY
    )
    month = col("date_slice")
    reason = (
        when(col("rieltor_id").isNull(), "no_agent")
        .when(col("snapshots").isNull(), "unknown_agent")
        .when(array_contains("snapshots", month), "filtered_out")
        .otherwise("not_in_snapshot")
    )
    on_roster = array_contains("posts.month", month).eqNullSafe(True)
    last_roster_entry = array_max(
        F.filter("posts", lambda entry: entry["month"] < month)
    )
    return (
        lookup_join(
            facts,
            _collect_employee_history(data.table("employees")),
            ["rieltor_id"],
            "left",
        )
        .filter(~on_roster)
        .withColumn("last_post", last_roster_entry)
        .select(
            "source",
            "deal_id",
            "rieltor_id",
            "date_slice",
            reason.alias("reason"),
            col("last_post.month").alias("last_roster_month"),
            col("last_post.city_name").alias("last_city"),
        )
    )


def deal_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the detail report, per feed and month."""
    data = SalesData(spark, data_dir)
    is_fact = col(CommissionRule.STRICT.value)
    stages = {
        "raw_rows": lit(True),
        "group_rows": col("in_results"),
        "fact_rows": is_fact,
        "classed_rows": is_fact & col("classed"),
    }
    agent_counts = (
        _evaluate_rules(data)
        .groupBy("source", *AGENT_MONTH_KEY)
        .agg(*(count_if(predicate).alias(name) for name, predicate in stages.items()))
    )
    roster_counts = (
        data.roster().groupBy(*AGENT_MONTH_KEY).agg(count("*").alias("posts"))
    )
    num_roster_rows = zeroifnull("posts")
    return (
        agent_counts.join(roster_counts, AGENT_MONTH_KEY, "left")
        .groupBy("source", "date_slice")
        .agg(
            *(F.sum(name).alias(name) for name in stages),
            F.sum(col("classed_rows") * least(num_roster_rows, lit(1))).alias(
                "matched_rows"
            ),
            F.sum(col("classed_rows") * num_roster_rows).alias("detail_rows"),
        )
    )


def rule_impact_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals and active agents per month and roster city under each commission rule."""
    data = SalesData(spark, data_dir)
    rules = [rule.value for rule in reversed(CommissionRule)]
    agent_counts = (
        _evaluate_rules(data)
        .filter(col(CommissionRule.BASE.value) & col("classed"))
        .groupBy(*AGENT_MONTH_KEY)
        .agg(*(count_if(rule).alias(rule) for rule in rules))
    )
    return (
        data.seats("city_name")
        .join(agent_counts, AGENT_MONTH_KEY, "left")
        .groupBy("date_slice", "city_name")
        .agg(
            *(F.sum(zeroifnull(rule)).alias(f"deals_{rule}") for rule in rules),
            *(count_if(col(rule) > 0).alias(f"agents_{rule}") for rule in rules),
        )
    )


def cross_feed_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals that both feeds credit to the same agent, which the reports double-count."""
    facts = SalesData(spark, data_dir).facts(CommissionRule.STRICT)
    source_predicates = {
        source: col("source") == source for source in (LOCAL, INTERREGIONAL)
    }
    row_counts = [
        count_if(predicate).alias(f"{source}_rows")
        for source, predicate in source_predicates.items()
    ]
    first_months = [
        F.min(when(predicate, col("date_slice"))).alias(f"{source}_month")
        for source, predicate in source_predicates.items()
    ]
    return (
        facts.filter(col("deal_id").isNotNull() & col("rieltor_id").isNotNull())
        .groupBy("deal_id", "rieltor_id")
        .agg(*row_counts, *first_months)
        .filter((col("local_rows") > 0) & (col("interregional_rows") > 0))
        .withColumn("same_month", col("local_month") == col("interregional_month"))
    )


def swapped_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent-months with incorrect flags in older stored slices, showing both sets of flags.

    The feeds used to be unioned by column position, which swapped ``commercial`` and
    ``new_building`` in interregional deals.
    """
    data = SalesData(spark, data_dir)
    commercial = col("commercial")
    new_building = col("new_building")

    def aggregate_legacy_flag(correct_flag: Column, swapped_flag: Column) -> Column:
        return bool_or(
            when(col("source") == LOCAL, correct_flag).otherwise(swapped_flag)
        )

    return (
        data.facts(CommissionRule.BASE)
        .filter(commercial | new_building)
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            bool_or(commercial).alias("commercial"),
            bool_or(new_building).alias("new_building"),
            aggregate_legacy_flag(commercial, new_building).alias("swapped_commercial"),
            aggregate_legacy_flag(new_building, commercial).alias(
                "swapped_new_building"
            ),
        )
        .filter(
            "commercial != swapped_commercial OR new_building != swapped_new_building"
        )
        .join(data.seats(), AGENT_MONTH_KEY)
    )


def _collect_employee_history(employees: DataFrame) -> DataFrame:
    """Collect each employee's snapshot months and roster entries into arrays, one element per month."""
    on_roster = is_on_roster()
    employee_months = employees.groupBy(
        col("employee_id").alias("rieltor_id"),
        when(is_snapshot_row(), col("period")).alias("month"),
    ).agg(
        bool_or(on_roster).alias("on_roster"),
        F.min(when(on_roster, col("city_name"))).alias("city_name"),
    )
    return employee_months.groupBy("rieltor_id").agg(
        collect_list("month").alias("snapshots"),
        collect_list(when(col("on_roster"), struct("month", "city_name"))).alias(
            "posts"
        ),
    )


def _evaluate_rules(data: SalesData) -> DataFrame:
    """Evaluate every predicate on all rows of both feeds, so that one scan covers all rules."""

    def evaluate_feed(
        table: str, source: str, date_column: str, predicates: list[Column]
    ) -> DataFrame:
        flagged = data.table(table).withColumns(class_flags())
        return flagged.select(
            lit(source).alias("source"),
            month_of(date_column).alias("date_slice"),
            "rieltor_id",
            is_included_in_results().alias("in_results"),
            is_classed().alias("classed"),
            *(
                predicate.alias(rule.value)
                for rule, predicate in zip(CommissionRule, predicates, strict=True)
            ),
        )

    local_predicates = [is_local_fact()] * len(CommissionRule)
    commission_predicates = [is_interregional_fact(rule) for rule in CommissionRule]
    return evaluate_feed(
        "deals", LOCAL, "date_deal_findep", local_predicates
    ).unionByName(
        evaluate_feed(
            "interregional_commissions",
            INTERREGIONAL,
            "date_close_month",
            commission_predicates,
        )
    )
