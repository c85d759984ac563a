"""The monthly reports exposed as SQL table functions.

After ``register_routines``, the session supports::

    SELECT * FROM deal_detail(DATE '2025-12-02')
    SELECT * FROM experience_summary()
    SELECT * FROM agent_slice(as_of => DATE '2025-06-15')

A missing or null date defaults to today. The routines filter by month before joining or aggregating,
since a filter on an all-months view would not be pushed down to the scans as a date range.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenurebook.functions.labels import PROPERTY_CLASSES
from tenurebook.functions.months import GRACE_DAYS, MonthRange
from tenurebook.functions.property_class import CLASS_FLAGS
from tenurebook.functions.rules import (
    INTERREGIONAL_FACT_SQL,
    LOCAL_FACT_SQL,
    ROSTER_SQL,
    CommissionRule,
    RosterPolicy,
)
from tenurebook.functions.tenure import (
    BANDS,
    LONG_PREFIX,
    computed_tenure_sql,
    tenure_band_sql,
)
from tenurebook.functions.text import to_sql_literals
from tenurebook.operators.reports import (
    DETAIL_COLUMNS,
    NAME_COLUMNS,
    POSITION_COLUMNS,
    SUMMARY_KEYS,
)
from tenurebook.operators.roster import (
    COMPUTED_TENURE,
    RECORDED_TENURE,
    ROSTER_RENAMES,
    TENURE_COLUMNS,
)
from tenurebook.sources.schemas import (
    DETAIL_SCHEMA,
    MONTH_DATE_COLUMNS,
    SLICE_SCHEMA,
    SUMMARY_SCHEMA,
)
from tenurebook.sources.tables import declared_schema, read_table, read_unchecked

SOURCES = ("employees", "deals", "interregional_commissions")


@dataclass(frozen=True)
class Routine:
    """A query over the month's ``agents`` and classified ``facts`` under a commission rule."""

    rule: CommissionRule
    returns: str
    query: str


def _format_columns(columns: Iterable[str], template: str = "{0}") -> str:
    return ", ".join(template.format(column) for column in columns)


REPORTING_MONTH_SQL = (
    f"trunc(date_sub(coalesce(as_of, current_date()), {GRACE_DAYS}), 'month')"
)

ROUTINES = {
    "deal_detail": Routine(
        CommissionRule.PATTERN,
        DETAIL_SCHEMA,
        f"""
        SELECT {_format_columns(DETAIL_COLUMNS)}
        FROM facts JOIN (SELECT * EXCEPT (city_name) FROM agents) USING (rieltor_id)
        """,
    ),
    "experience_summary": Routine(
        CommissionRule.BASE,
        SUMMARY_SCHEMA,
        f"""
        SELECT
            {_format_columns(SUMMARY_KEYS)},
            {_format_columns([RECORDED_TENURE, COMPUTED_TENURE], "sum({0} * deals * posts) AS {0}")},
            {_format_columns(["experience", "old_experience"], "sum(nvl2({0}, deals * posts, 0)) AS {0}")},
            {_format_columns(BANDS, "sum(if(experience = '{0}', deals * posts, 0)) AS {0}")},
            {_format_columns(BANDS, "sum(if(old_experience = '{0}', deals * posts, 0)) AS old_{0}")}
        FROM (SELECT rieltor_id, city_name, count(*) AS deals FROM facts GROUP BY ALL)
        JOIN (
            SELECT rieltor_id, {_format_columns(NAME_COLUMNS + TENURE_COLUMNS)}, count(*) AS posts
            FROM agents GROUP BY ALL
        ) USING (rieltor_id)
        GROUP BY {_format_columns(SUMMARY_KEYS)}
        """,
    ),
    "agent_slice": Routine(
        CommissionRule.BASE,
        SLICE_SCHEMA,
        f"""
        SELECT
            {_format_columns([*POSITION_COLUMNS, *CLASS_FLAGS, RECORDED_TENURE, COMPUTED_TENURE])},
            replace(experience, '{LONG_PREFIX}') AS experience,
            replace(old_experience, '{LONG_PREFIX}') AS old_experience
        FROM (SELECT DISTINCT {_format_columns(POSITION_COLUMNS + TENURE_COLUMNS)} FROM agents)
        JOIN (
            SELECT rieltor_id, {_format_columns(CLASS_FLAGS, "bool_or({0}) AS {0}")} FROM facts GROUP BY ALL
        ) USING (rieltor_id)
        """,
    ),
}


def build_routine_sql(name: str, view_prefix: str) -> str:
    """Build a routine's parameter list, return type and body over ``<view_prefix><table>`` views."""

    def build_from_where(table: str, predicate: str) -> str:
        date_column = MONTH_DATE_COLUMNS[table]
        month_filter = f"date_slice = {REPORTING_MONTH_SQL} AND {date_column} >= {REPORTING_MONTH_SQL} AND {date_column} < add_months({REPORTING_MONTH_SQL}, 1)"
        return f"FROM {view_prefix}{table} WHERE {month_filter} AND {predicate}"

    def build_fact_query(table: str, predicate: str) -> str:
        deal_date = f"CAST({MONTH_DATE_COLUMNS[table]} AS TIMESTAMP_NTZ) AS deal_date"
        columns = f"{deal_date}, city_name, rieltor_id, scripts_indicator, object_class"
        return f"SELECT {columns} {build_from_where(table, predicate)}"

    routine = ROUTINES[name]
    tenure = computed_tenure_sql("date_employment", "period")
    aliases = [
        f"{old} AS {new}" for old, new in ROSTER_RENAMES.items() if new != "date_slice"
    ]
    flags = {
        flag: f"object_class IN ({to_sql_literals(*PROPERTY_CLASSES[flag])})"
        for flag in CLASS_FLAGS
    }
    return f"""(as_of DATE DEFAULT NULL)
        RETURNS TABLE ({routine.returns})
        RETURN WITH
            agents AS (
                SELECT
                    *, {_format_columns(aliases)}, {tenure} AS {COMPUTED_TENURE},
                    {tenure_band_sql("experience_month")} AS experience,
                    {tenure_band_sql(tenure)} AS old_experience
                {build_from_where("employees", ROSTER_SQL[RosterPolicy.SALES])}
            ),
            facts AS (
                SELECT *, {_format_columns(f"{predicate} AS {flag}" for flag, predicate in flags.items())}
                FROM (
                    {build_fact_query("deals", LOCAL_FACT_SQL)}
                    UNION ALL
                    {build_fact_query("interregional_commissions", INTERREGIONAL_FACT_SQL[routine.rule])}
                )
                WHERE {" OR ".join(flags.values())}
            )
        {routine.query}
    """


def get_view_columns(table: str, source_df: DataFrame) -> list[str]:
    """Return a source's declared columns plus its month, from the partition column if present."""
    is_partitioned = "date_slice" in source_df.columns
    month = (
        "date(date_slice)"
        if is_partitioned
        else f"trunc(date({MONTH_DATE_COLUMNS[table]}), 'month')"
    )
    return [*declared_schema(table).names, f"{month} AS date_slice"]


def register_routines(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = ROUTINES,
    months_to_validate: MonthRange | None = None,
) -> None:
    """Register temporary table functions over a data directory, all three by default.

    Each directory gets its own views, so routines over different directories never share a source.
    For month-partitioned sources, only files in ``months_to_validate``, if given, are opened eagerly.
    """
    view_prefix = f"source_{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}_"
    for table in SOURCES:
        read_table(spark, data_dir, table, months_to_validate)
        source_df = read_unchecked(spark, data_dir, table)
        source_df.selectExpr(
            *get_view_columns(table, source_df)
        ).createOrReplaceTempView(view_prefix + table)
    for name in names:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{build_routine_sql(name, view_prefix)}"
        )


def call_routine(
    spark: SparkSession, data_dir: str, name: str, as_of: date | None = None
) -> DataFrame:
    """Register one routine over a data directory and select from it."""
    register_routines(spark, data_dir, [name], MonthRange.open_on(as_of))
    return spark.sql(f"SELECT * FROM {name}(:as_of)", args={"as_of": as_of})
