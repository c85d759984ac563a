"""Monthly deal trends, daily progress and deposit-to-deal conversion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    last_day,
    median,
    sequence,
    to_date,
    try_divide,
    when,
    year,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange, month_of
from tenurebook.functions.rules import DEPOSIT_VALID_DAYS, CommissionRule
from tenurebook.operators.facts import counted_deposits
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.roster import AGENT_MONTH_KEY
from tenurebook.operators.series import fill_gaps
from tenurebook.plans.periods import history_range


def city_activity_trend(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Count monthly deals per city, with MoM change, YoY ratio, moving average and YTD total.

    ``months`` defaults to the two years up to ``as_of``.
    """
    months = months or history_range(as_of)
    facts = SalesData(spark, data_dir, months).facts(CommissionRule.STRICT)
    counts = facts.groupBy("city_name", "date_slice").agg(
        count("*").alias("deal_count")
    )
    series = fill_gaps(
        counts, ["city_name"], "date_slice", months.as_array(), ["deal_count"]
    )
    deal_count = col("deal_count")
    city_window = Window.partitionBy("city_name").orderBy("date_slice")
    ytd_window = Window.partitionBy("city_name", year("date_slice")).orderBy(
        "date_slice"
    )
    lagged = {lag: F.lag(deal_count, lag).over(city_window) for lag in (1, 2, 12)}
    return series.withColumns(
        {
            "month_change": deal_count - lagged[1],
            "year_ratio": try_divide(deal_count, lagged[12]),
            "moving_mean": (deal_count + lagged[1] + lagged[2]) / 3,
            "year_to_date": F.sum(deal_count).over(ytd_window),
        }
    )


def month_to_date_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roster agents with at least one deal month to date, for each day and band."""
    data = SalesData(spark, data_dir)
    # After aggregation, each partition has at most one row per day. Inactive agents default to day 1.
    band_window = Window.partitionBy("date_slice", "experience")
    first_deals = (
        data.seats("experience")
        .filter(col("experience").isNotNull())
        .join(data.activity(), AGENT_MONTH_KEY, "left")
        .groupBy(
            "date_slice",
            "experience",
            coalesce(to_date("first_deal_date"), "date_slice").alias("report_date"),
        )
        .agg(
            count("first_deal_date").alias("new_agents"),
            F.sum(count("*")).over(band_window).alias("roster_agents"),
        )
    )
    keys = ["date_slice", "experience", "roster_agents"]
    days = sequence("date_slice", last_day("date_slice"))
    running_total = F.sum("new_agents").over(band_window.orderBy("report_date"))
    return fill_gaps(first_deals, keys, "report_date", days, ["new_agents"]).select(
        "report_date",
        "experience",
        "roster_agents",
        "new_agents",
        running_total.alias("active_agents"),
        (running_total / col("roster_agents")).alias("active_share"),
    )


def deposit_to_deal_conversion(
    spark: SparkSession, data_dir: str, max_days: int = DEPOSIT_VALID_DAYS
) -> DataFrame:
    """Compute deposit conversion within ``max_days`` and median days to close, by month and city."""
    data = SalesData(spark, data_dir)
    deposits = counted_deposits(data.table("deposits"))
    distinct_deposits = deposits.select(
        "deposit_id", "deal_id", "date_deposit", "city_name"
    ).distinct()
    # Collect the distinct dates into one row per deal so the join does not duplicate deposits.
    closing_dates = (
        data.local_facts()
        .groupBy("deal_id")
        .agg(collect_set(to_date("deal_date")).alias("deal_days"))
    )
    next_closing = array_min(
        F.filter("deal_days", lambda day: day >= col("date_deposit"))
    )
    return (
        lookup_join(distinct_deposits, closing_dates, ["deal_id"], "left")
        .withColumn("wait", datediff(next_closing, "date_deposit"))
        .withColumn("wait", when(col("wait") <= max_days, col("wait")))
        .groupBy(month_of("date_deposit").alias("date_slice"), "city_name")
        .agg(
            count("*").alias("deposit_count"),
            count("wait").alias("converted_count"),
            (count("wait") / count("*")).alias("conversion_rate"),
            # Spark keeps a count per distinct value, so this exact median needs little memory.
            median("wait").alias("median_days"),
        )
    )
