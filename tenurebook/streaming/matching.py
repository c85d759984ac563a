"""Match deposits to their closed deals, regardless of arrival order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date

from tenurebook.functions.rules import DEPOSIT_VALID_DAYS
from tenurebook.operators.facts import counted_deposits, local_facts
from tenurebook.operators.joins import lookup_join
from tenurebook.session import run_concurrently
from tenurebook.sources.monthly_table import BatchLog, get_distinct_months
from tenurebook.sources.workspace import temporary_table
from tenurebook.streaming.batches import process_available_batches

MATCH_KEY = ["deal_id", "rieltor_id"]
MATCH_SCHEMA = """
    deposit_id bigint, deal_id bigint, rieltor_id bigint, date_deposit date, deal_day date,
    wait_days int, date_slice date
"""
# Maximum gap between the month start dates of a deposit and its matching deal.
MATCH_WINDOW = timedelta(days=DEPOSIT_VALID_DAYS + 30)


def match_deposits(deposits: DataFrame, deals: DataFrame, out_dir: str) -> DataFrame:
    """Append to ``deposit_matches`` each deposit whose agent closes the deal before it expires.

    Events from both streams are stored in ``match_candidates``. A match is written by the first
    batch in which both events are available, so duplicates and status updates add no rows.
    """
    spark = deals.sparkSession
    events = _union_events(deposits, deals)
    candidates = BatchLog(spark, f"{out_dir}/match_candidates", events.schema)
    matches = BatchLog(spark, f"{out_dir}/deposit_matches", MATCH_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            temporary_table(batch.distinct()) as incoming,
            temporary_table(
                _union_stored_candidates(incoming, candidates, batch_id)
            ) as combined,
        ):
            writers = {
                "matches": partial(
                    matches.append, _find_new_matches(combined), batch_id
                ),
                "sides": partial(
                    candidates.append, combined.filter(col("is_new")), batch_id
                ),
            }
            run_concurrently(spark, writers)

    process_available_batches(events, process_batch, out_dir, "deposit_matches")
    return matches.read().drop("date_slice", "batch_id")


def _union_events(deposits: DataFrame, deals: DataFrame) -> DataFrame:
    """Union counted deposits and local facts into one stream, with nulls for missing columns."""
    deposit_events = counted_deposits(deposits).select(
        *MATCH_KEY, "date_slice", "deposit_id", "date_deposit"
    )
    deal_events = local_facts(deals).select(
        *MATCH_KEY, "date_slice", to_date("deal_date").alias("deal_day")
    )
    return deposit_events.unionByName(deal_events, allowMissingColumns=True).dropna(
        subset=MATCH_KEY
    )


def _union_stored_candidates(
    incoming: DataFrame, candidates: BatchLog, batch_id: int
) -> DataFrame:
    """Union incoming events with their stored match candidates, deduplicate and add ``is_new``."""
    months = get_distinct_months(incoming)
    candidate_months = [
        stored_month
        for stored_month in candidates.months()
        if any(abs(stored_month - month) <= MATCH_WINDOW for month in months)
    ]
    join_keys = incoming.select(*MATCH_KEY).distinct()
    existing = lookup_join(
        candidates.before(batch_id, candidate_months), join_keys, MATCH_KEY, "left_semi"
    )
    events = existing.unionByName(incoming.withColumn("batch_id", lit(batch_id)))
    return events.groupBy(incoming.columns).agg(
        (F.min("batch_id") == batch_id).alias("is_new")
    )


def _find_new_matches(events: DataFrame) -> DataFrame:
    deposit_events = events.filter(col("date_deposit").isNotNull()).drop("deal_day")
    deal_events = events.filter(col("deal_day").isNotNull()).select(
        *MATCH_KEY, "deal_day", col("is_new").alias("newly_closed")
    )
    return (
        lookup_join(deposit_events, deal_events, MATCH_KEY)
        .withColumn("wait_days", datediff("deal_day", "date_deposit"))
        .filter(col("wait_days").between(0, DEPOSIT_VALID_DAYS))
        .filter(col("is_new") | col("newly_closed"))
    )
