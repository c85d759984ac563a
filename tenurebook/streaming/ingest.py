"""Ingest the local deal feed, deduplicating redelivered rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sha2, to_json, unhex

from tenurebook.functions.months import month_of
from tenurebook.sources.monthly_table import BatchLog, get_distinct_months
from tenurebook.streaming.batches import process_available_batches


def land_deals(deals: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate the stream, append new rows to ``landed_deals`` and return that table.

    Rows that differ only in load time are duplicates, however far apart they arrive. Corrections
    differ in at least one other column and are kept.
    """
    payload = deals.drop("loaded_at")
    landed = BatchLog(
        deals.sparkSession,
        f"{out_dir}/landed_deals",
        _with_month_and_hash(payload).schema,
    )

    def append_new_rows(batch: DataFrame, batch_id: int) -> None:
        incoming = _with_month_and_hash(batch)
        existing_keys = landed.before(batch_id, get_distinct_months(incoming)).select(
            "delivery_key"
        )
        deduplicated = incoming.dropDuplicates(["delivery_key"])
        landed.append(
            deduplicated.join(existing_keys, "delivery_key", "left_anti"), batch_id
        )

    process_available_batches(payload, append_new_rows, out_dir, "landed_deals")
    return landed.read().select(*payload.columns)


def _with_month_and_hash(payload: DataFrame) -> DataFrame:
    """Add the month and a SHA-256 row hash, so later batches can skip reading stored notes.

    JSON encoding distinguishes nulls from empty strings and preserves field boundaries.
    """
    row_json = to_json(array(*(col(name).cast("string") for name in payload.columns)))
    return payload.withColumns(
        {
            "delivery_key": unhex(sha2(row_json, 256)),
            "date_slice": month_of("date_deal_findep"),
        }
    )
