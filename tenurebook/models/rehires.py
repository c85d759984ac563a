"""Entity resolution for employees rehired under a new employee id.

HR resets tenure to zero for a new id, which puts experienced rehires in the newcomer band. A new id
is linked to an old one if the names match, the old id left before the new one arrived, and they
share a team or city. Name alone is not a reliable match key: across cities, names match about as
often as expected by chance. No link is made when several employees with the same name left or
arrived in the same month, since the match is ambiguous.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    unix_date,
    when,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import calendar_months_between
from tenurebook.functions.rules import is_snapshot_row
from tenurebook.functions.tenure import tenure_band
from tenurebook.functions.text import clean_city_name, clean_person_name
from tenurebook.operators.components import connected_components
from tenurebook.operators.roster import AGENT_MONTH_KEY, RECORDED_TENURE
from tenurebook.sources.workspace import materialize

# Match criteria applied in addition to the name, in priority order.
MATCH_CRITERIA = ("same_team", "same_city")
# A recorded tenure above fifty years is a placeholder.
MAX_PLAUSIBLE_TENURE = 600


def rehire_identity_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee id linked to an earlier id, with the prior tenure to credit.

    ``person_id`` is the person's first id and ``prior_tenure`` is their total months under earlier
    ids. ``experience`` is the tenure band at rehire; ``adjusted_experience`` includes prior tenure.
    """
    periods = materialize(
        _build_employment_periods(SalesData(spark, data_dir).table("employees"))
    )
    links = materialize(_resolve_match_conflicts(_find_rehire_candidates(periods)))
    components = connected_components(
        links.select("previous_id", "employee_id").toDF("a", "b")
    )

    # A person's employment periods don't overlap, so each partition has at most one row per month.
    person_window = Window.partitionBy("component").orderBy("first_month")
    prior_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_tenure = F.sum("service").over(prior_window).cast("int")
    return (
        periods.join(components.withColumnRenamed("node", "employee_id"), "employee_id")
        .join(links, "employee_id", "left")
        .select(
            first("employee_id").over(person_window).alias("person_id"),
            "employee_id",
            "previous_id",
            "arrival.employee_name",
            "evidence",
            col("first_month").alias("return_month"),
            (
                calendar_months_between(
                    lag("last_month").over(person_window), "first_month"
                )
                - 1
            ).alias("months_away"),
            prior_tenure.alias("prior_tenure"),
            *_recorded_and_adjusted_bands(
                col("arrival.experience_month"), prior_tenure
            ),
        )
        .filter(col("previous_id").isNotNull())
    )


def returner_band_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent-months in which crediting prior tenure changes a rehire's tenure band."""
    rehires = rehire_identity_linking(spark, data_dir).select(
        col("employee_id").alias("rieltor_id"), "person_id", "prior_tenure"
    )
    agents = SalesData(spark, data_dir).roster()
    return (
        agents.groupBy(*AGENT_MONTH_KEY)
        .agg(F.max(RECORDED_TENURE).alias("tenure"))
        .join(rehires, "rieltor_id")
        .select(
            *AGENT_MONTH_KEY,
            "person_id",
            "tenure",
            "prior_tenure",
            *_recorded_and_adjusted_bands(col("tenure"), col("prior_tenure")),
        )
        .filter(~col("experience").eqNullSafe(col("adjusted_experience")))
    )


def _recorded_and_adjusted_bands(
    tenure: Column, prior_tenure: Column
) -> tuple[Column, Column]:
    adjusted_tenure = greatest(tenure.cast("long"), lit(0)) + prior_tenure
    recorded_band = tenure_band(tenure)
    adjusted_band = tenure_band(adjusted_tenure)
    return recorded_band.alias("experience"), adjusted_band.alias("adjusted_experience")


def _build_employment_periods(employees: DataFrame) -> DataFrame:
    """Return each id's first and last month, its primary position in both, and its final tenure."""
    is_primary = col("employee_status_priority").eqNullSafe(True)
    position_cols = ("employee_name", "city_name", "msd_id", "experience_month")
    periods = (
        employees.filter(is_snapshot_row())
        .groupBy("employee_id")
        .agg(
            F.min("period").alias("first_month"),
            F.max("period").alias("last_month"),
            # Use max for both the first and last month so non-null values are preferred over nulls.
            F.max(struct(-unix_date("period"), is_primary, *position_cols)).alias(
                "arrival"
            ),
            F.max(struct(unix_date("period"), is_primary, *position_cols)).alias(
                "departure"
            ),
        )
    )
    recorded_tenure = col("departure.experience_month")
    observed_months = calendar_months_between("first_month", "last_month") + 1
    final_tenure = when(
        recorded_tenure.between(0, MAX_PLAUSIBLE_TENURE), recorded_tenure
    ).otherwise(observed_months)
    return periods.withColumn("service", final_tenure)


def _find_rehire_candidates(periods: DataFrame) -> DataFrame:
    """Match arrivals to an immediately preceding departure with the same name and team or city.

    Both events must be unique within their month. Events are pre-aggregated by month, so each
    window partition has at most two rows per month and a placeholder name shared by many ids
    doesn't cause skew.
    """
    is_departure = col("end") == "departure"
    match_keys = array(
        col("post.msd_id").cast("string"), clean_city_name(col("post.city_name"))
    )
    events = (
        periods.unpivot(
            ["employee_id", "first_month", "last_month"],
            ["arrival", "departure"],
            "end",
            "post",
        )
        .withColumns(
            {"name": clean_person_name(col("post.employee_name")), "places": match_keys}
        )
        .select("*", posexplode("places").alias("evidence_no", "place"))
        .withColumn(
            "month", coalesce(when(is_departure, col("last_month")), "first_month")
        )
        .groupBy("name", "evidence_no", "place", "month", "end")
        .agg(when(count("*") == 1, F.min("employee_id")).alias("employee_id"))
    )
    # Sort arrivals before departures, since employees are still present in their last month.
    event_window = Window.partitionBy("name", "evidence_no", "place").orderBy(
        "month", is_departure
    )
    has_match_key = col("name").isNotNull() & col("place").isNotNull()
    previous_id = lag(when(is_departure & has_match_key, col("employee_id"))).over(
        event_window
    )
    return (
        events.withColumn("previous_id", previous_id)
        .filter(~is_departure)
        .select("employee_id", "previous_id", "evidence_no")
        .dropna()
    )


def _resolve_match_conflicts(candidates: DataFrame) -> DataFrame:
    """Reduce candidates to one-to-one links, preferring team matches over city matches."""
    for id_col in ("employee_id", "previous_id"):
        match_rank = row_number().over(
            Window.partitionBy(id_col).orderBy("evidence_no")
        )
        candidates = candidates.withColumn("choice", match_rank).filter(
            col("choice") == 1
        )
    match_criterion = lit(list(MATCH_CRITERIA))[col("evidence_no")]
    return candidates.select(
        "employee_id", "previous_id", match_criterion.alias("evidence")
    )
