"""Incrementally update the agent slice, deal detail and daily counts from both deal feeds.

Each function processes all available data and returns its table. ``employees`` is static during a
run. The next run applies any late-arriving or changed snapshot to that month's facts.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, lit, to_date

from tenurebook.functions.months import is_late
from tenurebook.functions.property_class import CLASS_FLAGS, aggregate_class_flags
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import filter_classified, deal_facts
from tenurebook.operators.reports import agent_slice, deal_detail
from tenurebook.operators.roster import AGENT_MONTH_KEY, roster
from tenurebook.operators.sieve import split_by_bloom_filter
from tenurebook.session import run_concurrently
from tenurebook.sources.monthly_table import (
    BatchLog,
    MergedTable,
    Month,
    get_distinct_months,
)
from tenurebook.sources.schemas import DETAIL_SCHEMA, SLICE_SCHEMA
from tenurebook.sources.workspace import temporary_table
from tenurebook.streaming.archive import FactArchive
from tenurebook.streaming.batches import process_available_batches

DAILY_COUNT_SCHEMA = """
    deal_day date, city_name string, on_time_count bigint, late_count bigint, date_slice date
"""
TEAM_ORDER = ("hrm_id", "hsd_id", "msd_id", "rieltor_id")
DAILY_KEY = ("date_slice", "deal_day", "city_name")


def follow_agent_slices(
    deals: DataFrame, commissions: DataFrame, employees: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert new facts into ``live_agent_slices`` by agent and month, merging their class flags.

    A late fact updates its own month, however old. Months without new facts are not rewritten.
    """
    name = "live_agent_slices"
    store = MergedTable(
        employees.sparkSession, f"{out_dir}/{name}", SLICE_SCHEMA, order=TEAM_ORDER
    )
    facts = filter_classified(deal_facts(deals, commissions, CommissionRule.BASE))
    facts = facts.select(*AGENT_MONTH_KEY, *CLASS_FLAGS)
    archive = FactArchive(roster(employees), f"{out_dir}/{name}_facts", facts.schema)

    def aggregate_flags(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(*AGENT_MONTH_KEY).agg(*aggregate_class_flags(), *extra_aggs)

    def rebuild_month(
        month: date, archived_facts: DataFrame, agents: DataFrame
    ) -> None:
        store.replace(agent_slice(aggregate_flags(archived_facts), agents), [month])

    def upsert_activity(
        activity: DataFrame, agents: DataFrame, months: set[Month]
    ) -> None:
        # Aggregate flags without the name columns, and rebuild rows only for this batch's agents.
        existing, _ = split_by_bloom_filter(
            store.read(months).select(*facts.columns), activity, AGENT_MONTH_KEY
        )
        batch_agents, _ = split_by_bloom_filter(agents, activity, AGENT_MONTH_KEY)
        combined = activity.withColumn("new", lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        flags = (
            aggregate_flags(combined, bool_or("new").alias("new"))
            .filter("new")
            .hint("shuffle_hash")
        )
        store.merge(
            agent_slice(flags, batch_agents),
            months,
            outdated=activity.select(*AGENT_MONTH_KEY),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        archive.add(aggregate_flags(batch), batch_id, upsert_activity)

    store.recover()
    archive.rebuild_changed_months(rebuild_month)
    process_available_batches(facts, process_batch, out_dir, name)
    return store.read()


def follow_deal_detail(
    deals: DataFrame, commissions: DataFrame, employees: DataFrame, out_dir: str
) -> DataFrame:
    """Join new facts to their month's roster and append them to ``live_deal_detail``."""
    name = "live_deal_detail"
    schema = f"{DETAIL_SCHEMA}, date_slice date"
    detail = BatchLog(employees.sparkSession, f"{out_dir}/{name}", schema)
    facts = filter_classified(deal_facts(deals, commissions, CommissionRule.STRICT))
    facts = facts.drop("source", "deal_id", "object_class", "loaded_at")
    archive = FactArchive(roster(employees), f"{out_dir}/{name}_facts", facts.schema)

    def rebuild_month(
        month: date, archived_facts: DataFrame, agents: DataFrame
    ) -> None:
        detail.rewrite_month(
            deal_detail(archived_facts, agents, carry=["batch_id"]), month
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def append_detail(
            new_facts: DataFrame, agents: DataFrame, _months: set[Month]
        ) -> None:
            # Prefilter the roster so a few late facts don't shuffle every agent of an old month.
            batch_agents, _ = split_by_bloom_filter(agents, new_facts, AGENT_MONTH_KEY)
            detail.append(deal_detail(new_facts, batch_agents.hint("merge")), batch_id)

        archive.add(batch, batch_id, append_detail)

    archive.rebuild_changed_months(rebuild_month)
    process_available_batches(facts, process_batch, out_dir, name)
    return detail.read().drop("date_slice", "batch_id")


def follow_daily_counts(
    deals: DataFrame, commissions: DataFrame, out_dir: str
) -> DataFrame:
    """Increment ``daily_deal_counts`` by day and city, and append late facts to ``late_facts``.

    Lateness is based on each fact's load time, so the result is independent of arrival order.
    """
    spark = deals.sparkSession
    facts = deal_facts(deals, commissions, CommissionRule.STRICT)
    counts = MergedTable(spark, f"{out_dir}/daily_deal_counts", DAILY_COUNT_SCHEMA)
    late_facts = BatchLog(spark, f"{out_dir}/late_facts", facts.schema)
    late = is_late("date_slice", "loaded_at")

    def sum_counts(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("on_time_count", "late_count"))
        return df.groupBy(*DAILY_KEY).agg(*totals)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.withColumn("deal_day", to_date("deal_date")).groupBy(*DAILY_KEY)
        count_aggs = count_if(~late).alias("on_time_count"), count_if(late).alias(
            "late_count"
        )
        with temporary_table(per_day.agg(*count_aggs)) as increments:
            counts.merge(
                increments,
                get_distinct_months(increments),
                sum_counts,
                once_as=f"batch-{batch_id}",
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_late_facts = partial(late_facts.append, batch.filter(late), batch_id)
        run_concurrently(
            spark,
            {
                "counts": partial(update_counts, batch, batch_id),
                "late": append_late_facts,
            },
        )

    process_available_batches(facts, process_batch, out_dir, "daily_deal_counts")
    return counts.read().drop("date_slice")
