"""Report builders over facts and the roster: detail, summary, slice and city grid.

Facts join to the roster of the same month, so each operator works on one month or many.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tenurebook.functions.aggregates import sum_if
from tenurebook.functions.property_class import CLASS_FLAGS
from tenurebook.functions.tenure import BANDS, tenure_band
from tenurebook.operators.facts import filter_classified
from tenurebook.operators.joins import many_to_many_join
from tenurebook.operators.roster import (
    AGENT_MONTH_KEY,
    COMPUTED_TENURE,
    MANAGER_COLUMNS,
    RECORDED_TENURE,
    TENURE_COLUMNS,
    get_home_cities,
)

NAME_COLUMNS = ("hsd_name", "msd_name", "rieltor_name")
SUMMARY_KEYS = ("city_name", *NAME_COLUMNS)
DETAIL_COLUMNS = (
    "deal_date",
    "city_name",
    *NAME_COLUMNS,
    "rieltor_id",
    "date_employment",
    *TENURE_COLUMNS,
    *CLASS_FLAGS,
    "scripts_indicator",
)
POSITION_COLUMNS = (
    "date_slice",
    "city_name",
    *MANAGER_COLUMNS,
    "rieltor_id",
    "rieltor_name",
)
SLICE_COLUMNS = (*POSITION_COLUMNS, *CLASS_FLAGS, *TENURE_COLUMNS)

# Each kind of city grid is identified by the header of its last column.
MONTH_HEADERS = {
    "roster": "date_slice",
    "deals": "date_deal",
    "deposits": "date_deposit",
}


def deal_detail(
    facts: DataFrame, agents: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per classified fact and matching roster row, with the month column first.

    The city comes from the deal. Unmatched facts are dropped; duplicates on either side fan out.
    Fact columns listed in ``carry`` are passed through after the standard columns.
    """
    deals = filter_classified(facts).select(
        *AGENT_MONTH_KEY,
        "deal_date",
        "city_name",
        *CLASS_FLAGS,
        "scripts_indicator",
        *carry,
    )
    roster_rows = agents.select(
        *AGENT_MONTH_KEY, *NAME_COLUMNS, "date_employment", *TENURE_COLUMNS
    )
    joined = many_to_many_join(deals, roster_rows, AGENT_MONTH_KEY)
    return joined.select("date_slice", *DETAIL_COLUMNS, *carry)


def count_detail_rows(
    facts: DataFrame,
    agents: DataFrame,
    fact_columns: Sequence[Column | str],
    roster_columns: Sequence[str],
) -> DataFrame:
    """Count detail rows (``pairs``) by month, agent and the given columns.

    Both sides are pre-aggregated and their counts multiplied, so the detail is never built.
    """
    deal_counts = (
        filter_classified(facts)
        .groupBy(*AGENT_MONTH_KEY, *fact_columns)
        .agg(count("*").alias("deals"))
    )
    roster_counts = agents.groupBy(*AGENT_MONTH_KEY, *roster_columns).agg(
        count("*").alias("posts")
    )
    joined = deal_counts.join(roster_counts, AGENT_MONTH_KEY).withColumn(
        "pairs", col("deals") * col("posts")
    )
    return joined.drop("deals", "posts")


def experience_summary(
    facts: DataFrame, agents: DataFrame, keys: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Aggregate the detail by deal city and the names of two managers and the agent.

    Tenure is summed once per deal, so dividing it by the deal count gives the deal-weighted average
    tenure. Agents with the same name are grouped together unless ``keys`` include ``rieltor_id``,
    and months are combined unless they include ``date_slice``.
    """
    tenure_totals = [
        F.sum(col(tenure) * col("pairs")).alias(tenure)
        for tenure in (RECORDED_TENURE, COMPUTED_TENURE)
    ]
    non_null_counts = [
        sum_if("pairs", col(band_column).isNotNull()).alias(band_column)
        for band_column in ("experience", "old_experience")
    ]
    band_counts = [
        sum_if("pairs", col(f"{prefix}experience") == band).alias(prefix + band)
        for prefix in ("", "old_")
        for band in BANDS
    ]
    counts = count_detail_rows(
        facts, agents, ["city_name"], [*NAME_COLUMNS, *TENURE_COLUMNS]
    )
    return counts.groupBy(*keys).agg(*tenure_totals, *non_null_counts, *band_counts)


def agent_slice(activity: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the distinct roster rows of agents with deals, with their property class flags.

    The city comes from the roster, and the bands use their short labels.
    """
    roster_rows = agents.select(*POSITION_COLUMNS, RECORDED_TENURE, COMPUTED_TENURE)
    # Deduplicate after the join, whose shuffle has already co-located the duplicates.
    active_agents = roster_rows.join(
        activity.select(*AGENT_MONTH_KEY, *CLASS_FLAGS), AGENT_MONTH_KEY
    ).distinct()
    short_bands = {
        "experience": tenure_band(col(RECORDED_TENURE), prefix=""),
        "old_experience": tenure_band(col(COMPUTED_TENURE), prefix=""),
    }
    return active_agents.withColumns(short_bands).select(*SLICE_COLUMNS)


def count_agents_by_city_band(
    agents: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Count distinct agents per month and city, pivoted by recorded tenure band.

    With ``events``, such as facts or deposits, only agents with an event that month are counted.
    A cell without agents is null, so that it stays blank in a spreadsheet.
    """
    agents_with_band = agents.filter(col("experience").isNotNull())
    agent_months = agents_with_band.select(
        *AGENT_MONTH_KEY, "city_name", "experience"
    ).distinct()
    if events is not None:
        agent_months = agent_months.join(
            events.select(*AGENT_MONTH_KEY).distinct(), AGENT_MONTH_KEY
        )
    band_counts = [
        F.sum(when(col("experience") == band, 1)).alias(band) for band in BANDS
    ]
    grid = agent_months.groupBy("date_slice", "city_name").agg(
        *band_counts, count("*").alias("sum")
    )
    return grid.select("city_name", *BANDS, "sum", "date_slice")


def aggregate_city_flows(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Count facts and distinct agents by ``home_city`` and ``deal_city``, where the two differ."""
    return (
        facts.groupBy(*AGENT_MONTH_KEY, col("city_name").alias("deal_city"))
        .count()
        .join(get_home_cities(agents), AGENT_MONTH_KEY)
        .filter(col("home_city") != col("deal_city"))
        .groupBy("home_city", "deal_city")
        .agg(
            F.sum("count").alias("deal_count"),
            count_distinct("rieltor_id").alias("agent_count"),
        )
    )
