"""Predict deal activity and attrition for each agent.

Both models are logistic regressions on the same agent-month panel. To avoid leakage, features use
only the row's month and earlier months, and training uses only labels known by the scoring month.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tenurebook.dataset import SalesData
from tenurebook.functions import labels
from tenurebook.functions.months import month_index, shift_month
from tenurebook.functions.rules import is_on_roster, is_snapshot_row
from tenurebook.functions.tenure import computed_tenure
from tenurebook.operators.facts import with_deal_counts
from tenurebook.plans.periods import closed_month, latest_month
from tenurebook.sources.workspace import materialize

DEAL_HORIZON = 1
ATTRITION_HORIZON = 3
# Knots for the piecewise linear tenure features. Tenure matters most in the first months.
TENURE_KNOTS = (1, 2, 4, 6, 8, 12)
RIDGE_PENALTY = 1e-3


def next_month_deal_model(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Predict each agent's probability of being active in the last closed month.

    Scores the agents on the roster one month earlier. ``actual`` is the observed outcome, and is
    not meaningful if the target month has no data yet.
    """
    outcome_window = _employee_history_window().rangeBetween(DEAL_HORIZON, DEAL_HORIZON)
    is_active = count_if(col("on_roster") & col("active")).over(outcome_window) > 0
    return _predict(
        SalesData(spark, data_dir), is_active, closed_month(as_of), DEAL_HORIZON
    )


def agent_attrition_model(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Predict each agent's probability of having left by the month of ``as_of``.

    Scores the agents on the roster three months earlier. ``actual`` is true if the agent is missing
    from the target month's snapshot. An internal transfer does not count as attrition.
    """
    outcome_window = _employee_history_window().rangeBetween(
        ATTRITION_HORIZON, ATTRITION_HORIZON
    )
    has_left = count("*").over(outcome_window) == 0
    return _predict(
        SalesData(spark, data_dir), has_left, latest_month(as_of), ATTRITION_HORIZON
    )


def _predict(
    data: SalesData, outcome: Column, outcome_month: date, horizon: int
) -> DataFrame:
    scoring_month = shift_month(outcome_month, -horizon)
    panel = with_deal_counts(
        _build_employee_panel(data.table("employees")), data.activity()
    )
    examples = materialize(
        panel.withColumns({"features": _build_features(), "actual": outcome})
        .filter(col("on_roster") & (col("date_slice") <= scoring_month))
        .select("date_slice", "rieltor_id", "features", "actual")
    ).withColumns(
        {"features": array_to_vector("features"), "label": col("actual").cast("int")}
    )

    training_set = examples.filter(
        col("date_slice") <= shift_month(scoring_month, -horizon)
    )
    scoring_set = examples.filter(col("date_slice") == scoring_month)
    if training_set.isEmpty():
        return scoring_set.select("rieltor_id", lit(0.5).alias("probability"), "actual")
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(training_set)
    probability = vector_to_array("probability")[1]
    return model.transform(scoring_set).select(
        "rieltor_id", probability.alias("probability"), "actual"
    )


def _employee_history_window() -> WindowSpec:
    """Return a per-employee window ordered by month. Employee-months are unique in the panel."""
    return Window.partitionBy("rieltor_id").orderBy("month_no")


def _build_employee_panel(employees: DataFrame) -> DataFrame:
    """Aggregate to one row per employee and snapshot, with roster attributes where available."""
    on_roster = col("on_roster")
    work_status = col("employee_work_status")
    attributes = {
        "recorded": col("experience_month"),
        "computed": computed_tenure("date_employment", "period"),
        "on_leave": work_status == labels.ON_ANNUAL_LEAVE,
        "paused": work_status == labels.REQUESTS_PAUSED,
        "absent": ~work_status.isin(*labels.WORKING_STATUSES),
        "dismissed": col("employee_status") == labels.DISMISSED,
        "set_aside": col("employee_group_0"),
    }
    return (
        employees.filter(is_snapshot_row())
        .withColumn("on_roster", is_on_roster())
        .groupBy(
            col("period").alias("date_slice"), col("employee_id").alias("rieltor_id")
        )
        .agg(
            bool_or(on_roster).alias("on_roster"),
            *(
                F.max(when(on_roster, expr)).alias(name)
                for name, expr in attributes.items()
            ),
        )
        .withColumn("month_no", month_index("date_slice"))
    )


def _build_features() -> Column:
    """Build a numeric array of tenure, status and deal history features, filling nulls with 0."""
    tenures = [coalesce("recorded", "computed"), coalesce("computed", "recorded")]
    tenure_features = [
        least(greatest(tenure, lit(0)), lit(knot))
        for tenure in tenures
        for knot in TENURE_KNOTS
    ]
    status_flags = map(col, ("on_leave", "paused", "absent", "dismissed", "set_aside"))

    deal_features = [log1p("deal_count")]
    for lookback_months in (2, 23):
        window = _employee_history_window().rangeBetween(-lookback_months, 0)
        n_months = count("*").over(window)
        # Smooth with a prior of one deal in one month so short histories don't give extreme rates.
        deal_features.append(
            log((F.sum("deal_count").over(window) + 1) / (n_months + 1))
        )
        deal_features.append((count_if("active").over(window) + 0.5) / (n_months + 1))
    return array(
        *(
            zeroifnull(value.cast("double"))
            for value in (*tenure_features, *status_flags, *deal_features)
        )
    )
