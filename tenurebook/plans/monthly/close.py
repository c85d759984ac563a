"""The month-end close job. Output layout::

agent_slices/date_slice=2025-11-01/    slice store, shared by all months
2025-11/detail/, summary/              Parquet
2025-11/<kind>_extract/                one CSV file each
2025-11/roster_conflicts/              duplicate roster keys, for HR to fix
2025-11/manifest/                      non-empty only when all outputs above are complete
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import (
    aggregate_agent_activity,
    filter_classified,
    counted_deposits,
    interregional_facts,
)
from tenurebook.operators.reports import agent_slice, deal_detail, experience_summary
from tenurebook.operators.roster import AGENT_MONTH_KEY
from tenurebook.plans.monthly.extracts import write_city_extract
from tenurebook.session import run_concurrently
from tenurebook.sources.files import SharedPath
from tenurebook.sources.monthly_table import empty_dataframe
from tenurebook.sources.workspace import materialize, new_scratch_path, save_table
from tenurebook.stores.agent_slices import SliceStore

MANIFEST_SCHEMA = "output_name string, date_slice date, row_count bigint"

logger = logging.getLogger(__name__)


def close_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the store, write the month's reports and return the manifest of their row counts.

    Every step overwrites its previous output, so the job is idempotent and safe to rerun.
    """
    out_dir = out_dir or new_scratch_path(spark, "month-close")
    data = SalesData(spark, data_dir, MonthRange.open_on(as_of))
    month = data.months.first
    folder = f"{out_dir}/{month:%Y-%m}"

    # Opening a source validates it, so open them all before modifying any published output.
    deposits = counted_deposits(data.table("deposits"), data.months)
    agents, facts, activity = _load_month_inputs(data)
    _invalidate_manifest(spark, folder)

    detail = deal_detail(facts, agents).drop("date_slice")
    writers: dict[str, Callable[[], DataFrame]] = {
        "slice": partial(_store_slice, agent_slice(activity, agents), out_dir, month),
        "detail": partial(save_table, detail, folder, "detail"),
        "summary": partial(
            save_table, experience_summary(facts, agents), folder, "summary"
        ),
        "roster_extract": partial(write_city_extract, "roster", agents, None, folder),
        "deals_extract": partial(write_city_extract, "deals", agents, activity, folder),
        "deposits_extract": partial(
            write_city_extract, "deposits", agents, deposits, folder
        ),
    }
    results = run_concurrently(
        spark, {**writers, "check": partial(_report_conflicts, agents, folder)}
    )
    entries = [_build_manifest_entry(name, month, results[name]) for name in writers]
    return save_table(
        reduce(DataFrame.unionByName, entries).coalesce(1), folder, "manifest"
    )


def _load_month_inputs(data: SalesData) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the month's roster, strict facts and activity, scanning each source once."""
    commissions = data.table("interregional_commissions")
    inputs = {
        "agents": data.roster(),
        "local": filter_classified(data.local_facts()),
        "commissions": commissions.filter(data.months.covers("date_close_month")),
    }
    staged = run_concurrently(
        data.spark, {name: partial(materialize, inputs[name]) for name in inputs}
    )

    def build_facts(rule: CommissionRule) -> DataFrame:
        return staged["local"].unionByName(
            interregional_facts(staged["commissions"], rule)
        )

    return (
        staged["agents"],
        build_facts(CommissionRule.STRICT),
        aggregate_agent_activity(build_facts(CommissionRule.BASE)),
    )


def _invalidate_manifest(spark: SparkSession, folder: str) -> None:
    """Truncate any existing manifest so partially overwritten outputs aren't marked complete."""
    if (SharedPath(spark, folder) / "manifest").exists():
        save_table(
            empty_dataframe(spark, StructType.fromDDL(MANIFEST_SCHEMA)),
            folder,
            "manifest",
        )


def _store_slice(rows: DataFrame, out_dir: str, month: date) -> DataFrame:
    store = SliceStore(rows.sparkSession, out_dir)
    store.load(rows, [month])
    return store.read([month])


def _report_conflicts(agents: DataFrame, folder: str) -> DataFrame:
    key_counts = agents.groupBy(*AGENT_MONTH_KEY).agg(count("*").alias("row_count"))
    conflicts = save_table(
        key_counts.filter(col("row_count") > 1), folder, "roster_conflicts"
    )
    if agent_count := conflicts.count():
        logger.warning(
            "%d agents are listed more than once, which multiplies their deals in the detail and "
            "the summary; see %s/roster_conflicts",
            agent_count,
            folder,
        )
    return conflicts


def _build_manifest_entry(name: str, month: date, output_df: DataFrame) -> DataFrame:
    return output_df.agg(
        lit(name).alias("output_name"),
        lit(month).alias("date_slice"),
        count("*").alias("row_count"),
    )
