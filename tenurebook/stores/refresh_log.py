"""Resolve logged refresh calls to reporting months, and replay them to rebuild the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    max_by,
    struct,
    to_date,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.months import reporting_month_of
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import aggregate_agent_activity
from tenurebook.operators.reports import agent_slice
from tenurebook.sources.monthly_table import MonthlyTable
from tenurebook.sources.schemas import SLICE_SCHEMA
from tenurebook.sources.workspace import new_scratch_path


def reporting_month_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month each logged call refreshed, and whether it was that month's latest call."""
    calls = _resolve_calls(SalesData(spark, data_dir).table("refresh_calls"))
    return calls.join(_get_latest_calls(calls), "date_slice").select(
        "call_id",
        "as_of_date",
        "date_slice",
        add_months("date_slice", 1).alias("slice_end"),
        (col("call_id") == col("final_call_id")).alias("is_final"),
    )


def slice_refresh_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the refresh log to rebuild the store's final state in ``replayed_slices``.

    A call overwrites its whole month, so only the latest call per month matters. The replay runs as
    a single job that builds each month from the facts loaded as of that call.
    """
    data = SalesData(spark, data_dir)
    latest_calls = _get_latest_calls(_resolve_calls(data.table("refresh_calls")))
    facts = data.facts(CommissionRule.BASE).join(latest_calls, "date_slice")
    activity = aggregate_agent_activity(
        facts.filter(col("loaded_at") <= col("refreshed_at"))
    )
    slices = agent_slice(activity, data.roster()).join(latest_calls, "date_slice")

    path = f"{out_dir or new_scratch_path(spark, 'replay')}/replayed_slices"
    table = MonthlyTable(spark, path, f"{SLICE_SCHEMA}, refreshed_at timestamp_ntz")
    table.replace(slices, table.months())
    return table.read()


def _resolve_calls(calls: DataFrame) -> DataFrame:
    as_of = coalesce("p_date_slice", to_date("called_at"))
    return calls.withColumns(
        {"as_of_date": as_of, "date_slice": reporting_month_of(as_of)}
    )


def _get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest call per month. With one row per month, it is safe to broadcast."""
    return broadcast(
        calls.groupBy("date_slice").agg(
            F.max("called_at").alias("refreshed_at"),
            max_by("call_id", struct("called_at", "call_id")).alias("final_call_id"),
        )
    )
