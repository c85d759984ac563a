"""Agent retention, time to first deal and periods of inactivity.

The roster is deduplicated to one row per agent and month first, so each agent's window partition
is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    lead,
    lit,
    product,
    row_number,
    sequence,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import month_index, calendar_months_between
from tenurebook.operators.series import fill_gaps


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and active agents in each monthly hire cohort by months since joining.

    An agent's cohort is their first roster month, so the earliest cohort includes all prior hires.
    """
    data = SalesData(spark, data_dir)
    cohort_counts = (
        data.seats_with_deals()
        .withColumn(
            "cohort_month", F.min("date_slice").over(Window.partitionBy("rieltor_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "date_slice").alias("months_since"),
        )
        .agg(count("*").alias("on_roster"), count_if("active").alias("active_agents"))
    )
    month_offsets = sequence(
        lit(0), calendar_months_between("cohort_month", _latest_roster_month(data))
    )
    count_columns = ["on_roster", "active_agents"]
    cohort_size = first("on_roster").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return fill_gaps(
        cohort_counts, ["cohort_month"], "months_since", month_offsets, count_columns
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        *count_columns,
        (col("on_roster") / cohort_size).alias("retention"),
    )


def time_to_first_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for newcomers' time to first deal, in months.

    Agents who leave without a deal, or still have none, are censored at their last roster month.
    Agents on the earliest roster are excluded because their start date is unknown.
    """
    data = SalesData(spark, data_dir)
    earliest_month = data.roster().agg(F.min("date_slice")).scalar()
    newcomers = (
        data.seats_with_deals()
        .groupBy("rieltor_id")
        .agg(
            F.min("date_slice").alias("joined"),
            F.min(when(col("active"), col("date_slice"))).alias("first_deal"),
            F.max("date_slice").alias("last_seen"),
        )
        .filter(col("joined") > earliest_month)
    )
    duration = calendar_months_between("joined", coalesce("first_deal", "last_seen"))
    event_table = newcomers.groupBy(duration.alias("months_since")).agg(
        count("*").alias("ended"), count("first_deal").alias("first_deals")
    )
    # There is only one row per duration in months, so an unpartitioned window is safe.
    duration_window = Window.orderBy("months_since")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return event_table.withColumn(
        "at_risk", F.sum("ended").over(at_risk_window)
    ).select(
        "months_since",
        "at_risk",
        "first_deals",
        (col("ended") - col("first_deals")).alias("censored"),
        product(1 - col("first_deals") / col("at_risk"))
        .over(duration_window)
        .alias("share_waiting"),
    )


def agent_idle_spells(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find periods of consecutive roster months without a deal, and how each period ended.

    The ``outcome`` is ``deal``, ``left`` or, if the period reaches the latest roster, ``open``.
    """
    data = SalesData(spark, data_dir)
    agent_window = Window.partitionBy("rieltor_id").orderBy("date_slice")
    on_next_roster = lead("date_slice").over(agent_window) == add_months(
        "date_slice", 1
    )
    outcome = (
        when(col("last_month") == _latest_roster_month(data), "open")
        .when(col("deal_follows"), "deal")
        .otherwise("left")
    )
    return (
        data.seats_with_deals()
        .withColumn("deal_follows", on_next_roster & lead("active").over(agent_window))
        .filter(~col("active"))
        # Gaps and islands: month index minus row number is constant across consecutive idle months.
        .withColumn(
            "spell", month_index("date_slice") - row_number().over(agent_window)
        )
        .groupBy("rieltor_id", "spell")
        .agg(
            F.min("date_slice").alias("first_month"),
            F.max("date_slice").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            bool_or("deal_follows").alias("deal_follows"),
        )
        .filter(col("month_count") >= min_months)
        .select(
            "rieltor_id",
            "first_month",
            "last_month",
            "month_count",
            outcome.alias("outcome"),
        )
    )


def _latest_roster_month(data: SalesData) -> Column:
    return data.roster().agg(F.max("date_slice")).scalar()
