"""Headcount movements and projections by city."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    count_if,
    explode,
    lead,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.aggregates import sum_if
from tenurebook.functions.months import MonthRange
from tenurebook.functions.tenure import BANDS, tenure_band
from tenurebook.operators.roster import (
    AGENT_MONTH_KEY,
    RECORDED_TENURE,
    get_home_cities,
)
from tenurebook.sources.workspace import materialize


def roster_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's monthly headcount change into joiners, transfers and leavers."""
    agents = SalesData(spark, data_dir).roster()
    current_city = struct("home_city")
    previous_city = _value_at_month_offset(-1, current_city)
    next_city = _value_at_month_offset(1, current_city)
    arrival = when(previous_city.isNull(), "joiners").when(
        previous_city != current_city, "moved_in"
    )
    departure = when(next_city.isNull(), "leavers").when(
        next_city != current_city, "moved_out"
    )
    agent_months = get_home_cities(agents).withColumns(
        {"closing": arrival, "opening": departure}
    )

    # Each row counts toward its own month's closing headcount and the next month's opening one.
    entries = agent_months.unpivot(
        ["date_slice", "home_city"], ["closing", "opening"], "side", "movement"
    )
    is_opening = col("side") == "opening"
    movement_counts = [
        count_if(col("movement") == movement).alias(movement)
        for movement in ("joiners", "moved_in", "moved_out", "leavers")
    ]
    month_bounds = agents.agg(array(F.min("date_slice"), F.max("date_slice"))).scalar()
    return (
        entries.withColumn(
            "date_slice", add_months("date_slice", is_opening.cast("int"))
        )
        .filter(
            (col("date_slice") > month_bounds[0])
            & (col("date_slice") <= month_bounds[1])
        )
        .groupBy("date_slice", col("home_city").alias("city_name"))
        .agg(
            count_if(is_opening).alias("opening"),
            *movement_counts,
            count_if(~is_opening).alias("closing"),
        )
    )


def band_headcount_projection(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Project monthly headcount by city and band, assuming constant hiring and attrition rates.

    Agents move between bands, or leave, at the observed company-wide monthly rates. Each city adds
    its own average number of new hires.
    """
    transitions = materialize(
        _count_band_transitions(SalesData(spark, data_dir).roster())
    )
    # Safe to collect: at most twelve rows per month (three bands, each with four next states).
    company_totals = transitions.groupBy("date_slice", "band", "next_band").agg(
        F.sum("seats").alias("seats")
    )
    transition_rows = company_totals.collect()
    months = [row.date_slice for row in transition_rows]
    month_range = (
        MonthRange(min(months), max(months)) if months else MonthRange.open_on()
    )
    rates = _transition_rates(
        [row for row in transition_rows if row.date_slice < month_range.last]
    )

    def count_by_band(condition: Column, divisor: int = 1) -> Column:
        counts = [sum_if("seats", condition & (col("band") == band)) for band in BANDS]
        return array(*(count / divisor for count in counts))

    def project_next_month(headcount: Column, _step: Column) -> Column:
        band_indices = range(len(BANDS))
        retained = [
            sum(headcount[src] * rates[src][dst] for src in band_indices)
            for dst in band_indices
        ]
        return array(*(col("intake")[dst] + retained[dst] for dst in band_indices))

    month = col("date_slice")
    city_baselines = transitions.groupBy("city_name").agg(
        count_by_band(month == month_range.last).alias("start"),
        count_by_band(
            col("is_new") & (month > month_range.first), max(len(month_range) - 1, 1)
        ).alias("intake"),
    )
    headcounts = aggregate(sequence(lit(1), "step"), "start", project_next_month)
    band_headcounts = explode(map_from_arrays(lit(list(BANDS)), headcounts))
    return (
        city_baselines.withColumn("step", explode(sequence(lit(1), lit(steps))))
        .select("city_name", "step", band_headcounts.alias("experience", "headcount"))
        .withColumn("date_slice", add_months(lit(month_range.last), "step"))
        .select("city_name", "experience", "step", "date_slice", "headcount")
    )


def _value_at_month_offset(offset: int, value: Column) -> Column:
    """Return an agent's value in the previous (-1) or next (1) calendar month, or null if absent."""
    agent_window = Window.partitionBy("rieltor_id").orderBy("date_slice")
    is_adjacent = lead("date_slice", offset).over(agent_window) == add_months(
        "date_slice", offset
    )
    return when(is_adjacent, lead(value, offset).over(agent_window))


def _count_band_transitions(agents: DataFrame) -> DataFrame:
    """Count agents by month, city, band, next month's band and whether they are new.

    Rows are deduplicated per agent and month by maximum tenure, with ties broken by city name.
    """
    tenure = col(RECORDED_TENURE)
    city = col("city_name")
    agent_months = (
        agents.filter(tenure >= 0)
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            tenure_band(F.max(tenure)).alias("band"),
            F.min(struct(-tenure, city.isNull(), city))["city_name"].alias("city_name"),
        )
    )
    band = col("band")
    return (
        agent_months.withColumns(
            {
                "is_new": _value_at_month_offset(-1, band).isNull(),
                "next_band": _value_at_month_offset(1, band),
            }
        )
        .groupBy("date_slice", "city_name", "band", "next_band", "is_new")
        .agg(F.count("*").alias("seats"))
    )


def _transition_rates(transitions: Sequence[Row]) -> list[list[float]]:
    """Return the monthly band transition matrix. The remainder of each row is attrition."""
    next_states = (*BANDS, None)
    counts = np.zeros((len(BANDS), len(next_states)))
    for row in transitions:
        counts[BANDS.index(row.band), next_states.index(row.next_band)] += row.seats
    return (counts[:, :-1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)).tolist()
