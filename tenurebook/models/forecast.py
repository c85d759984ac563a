"""Forecast monthly deal counts per city.

Most cities close too few deals to estimate their own seasonality. Seasonality and growth are
therefore estimated company-wide, and the forecast is allocated by each city's recent share.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tenurebook.dataset import SalesData
from tenurebook.functions.aggregates import sum_if
from tenurebook.functions.months import MonthRange, calendar_months_between, shift_month
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.joins import lookup_join
from tenurebook.plans.periods import history_range
from tenurebook.sources.workspace import materialize

HORIZON = 3
# Exponential decay factor: the weight of a month relative to the following month.
DECAY = 0.75


def city_deal_forecast(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return forecast and actual deal counts per listed city for the three months after ``months``.

    By default, trains on the two years up to ``as_of`` and holds out the last three months for
    backtesting.
    """
    history = history_range(as_of)
    training_range = months or MonthRange(
        history.first, shift_month(history.last, -HORIZON)
    )
    forecast_range = MonthRange(
        shift_month(training_range.last, 1), shift_month(training_range.last, HORIZON)
    )
    data = SalesData(
        spark, data_dir, MonthRange(training_range.first, forecast_range.last)
    )
    counts = (
        data.facts(CommissionRule.STRICT).groupBy("city_name", "date_slice").count()
    )
    counts = materialize(
        lookup_join(counts, data.listed_cities(), ["city_name"], "left_semi")
    )

    is_training = training_range.covers("date_slice")
    company_totals = dict(
        counts.filter(is_training).groupBy("date_slice").sum("count").collect()
    )
    weight = F.pow(
        DECAY, calendar_months_between("date_slice", lit(training_range.last))
    )
    level = F.sum(when(is_training, col("count") * weight))

    def build_forecast(month: date) -> Column:
        return struct(
            lit(month).alias("date_slice"),
            (level * level_multiplier(company_totals, training_range, month)).alias(
                "forecast"
            ),
            sum_if("count", col("date_slice") == month).alias("actual"),
        )

    forecasts = counts.groupBy("city_name").agg(
        array(*map(build_forecast, forecast_range)).alias("outlooks")
    )
    return forecasts.select("city_name", inline("outlooks")).filter(
        col("forecast").isNotNull()
    )


def level_multiplier(
    company_totals: Mapping[date, int], training_range: MonthRange, month: date
) -> float:
    """Return the factor that converts a decayed sum of training counts to a forecast for ``month``.

    The company forecast is the same month last year, scaled by recent year-over-year growth.
    Without prior-year data, it falls back to the exponentially weighted average.
    """
    weights = {
        past: DECAY**lag for lag, past in enumerate(reversed(list(training_range)))
    }
    comparable_months = [
        past for past in weights if shift_month(past, -12) in company_totals
    ]
    prior_year_count = company_totals.get(shift_month(month, -12))
    if not (comparable_months and prior_year_count):
        return 1 / sum(weights.values())

    def decayed_sum(months: list[date], shift: int = 0) -> float:
        return sum(
            weights[past] * company_totals.get(shift_month(past, shift), 0)
            for past in months
        )

    yoy_growth = decayed_sum(comparable_months) / decayed_sum(
        comparable_months, shift=-12
    )
    return prior_year_count * yoy_growth / decayed_sum(list(weights))
