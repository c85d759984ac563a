"""Agent roster and tenure, derived from monthly employee snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import RosterPolicy, is_on_roster
from tenurebook.functions.tenure import computed_tenure, tenure_band

# Join key between facts and the roster.
AGENT_MONTH_KEY = ["date_slice", "rieltor_id"]

# Published column names for the tenure recorded by the HR system and the tenure computed here.
RECORDED_TENURE = "experience_ten_days"
COMPUTED_TENURE = "old_experience_ten_days"
TENURE_COLUMNS = (RECORDED_TENURE, COMPUTED_TENURE, "experience", "old_experience")
MANAGER_COLUMNS = ("hrm_id", "hrm_name", "hsd_id", "hsd_name", "msd_id", "msd_name")

ROSTER_RENAMES = {
    "period": "date_slice",
    "employee_id": "rieltor_id",
    "employee_name": "rieltor_name",
    "experience_month": RECORDED_TENURE,
}


def roster(
    employees: DataFrame,
    policy: RosterPolicy = RosterPolicy.SALES,
    months: MonthRange | None = None,
) -> DataFrame:
    """Return the employee rows that satisfy the policy, with both tenures and their bands.

    ``experience`` is the recorded tenure band and ``old_experience`` is the computed tenure band.
    Duplicate agent rows are preserved; each report decides how to handle them.
    """
    if months:
        employees = employees.filter(months.covers("period"))
    return (
        employees.filter(is_on_roster(policy))
        .withColumnsRenamed(ROSTER_RENAMES)
        .withColumn(COMPUTED_TENURE, computed_tenure("date_employment", "date_slice"))
        .withColumns(
            {
                "experience": tenure_band(col(RECORDED_TENURE)),
                "old_experience": tenure_band(col(COMPUTED_TENURE)),
            }
        )
    )


def get_home_cities(agents: DataFrame) -> DataFrame:
    """Return one ``home_city`` per month and agent, taking the first alphabetically on conflict."""
    return agents.groupBy(*AGENT_MONTH_KEY).agg(F.min("city_name").alias("home_city"))


def unpivot_tenure(agents: DataFrame) -> DataFrame:
    """Unpivot to distinct rows of month, agent, ``measure`` (recorded or computed) and ``tenure`` >= 0."""
    measures = [
        col(RECORDED_TENURE).alias("recorded"),
        col(COMPUTED_TENURE).alias("computed"),
    ]
    unpivoted = agents.unpivot(AGENT_MONTH_KEY, measures, "measure", "tenure")
    return unpivoted.filter(col("tenure") >= 0).distinct()
