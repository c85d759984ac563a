"""Test persisted tables across repeated, out-of-order and interrupted runs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count_distinct

from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.roster import roster
from tenurebook.plans.definitions import find_definition_files, build_definition_sql
from tenurebook.sources.monthly_table import MonthlyTable
from tenurebook.sources.tables import read_table
from tenurebook.stores.agent_slices import (
    MissingStoreError,
    SliceStore,
    backfill_store,
    create_store,
    refresh_store,
)
from tenurebook.stores.assignments import AssignmentHistory, assignment_history
from tenurebook.stores.current_deals import CurrentDeals, merge_deal_loads
from tenurebook.stores.deal_feed import unified_deal_feed
from tenurebook.stores.deposit_history import DepositHistory
from tests.comparing import assert_same_table, query_shared_relations, run_sql
from tests.rows import (
    NOVEMBER_CLOSE_DATE,
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    arrow_table,
    commission,
    deal,
    employee,
    noon,
    values,
)
from tests.stops import list_data_files, stopped_after

AUTUMN = MonthRange(SEPTEMBER, DECEMBER)


@pytest.fixture
def dealing(data_with):
    """Return a factory for data directories with one deal per given agent per month in AUTUMN."""
    employees = [employee(agent, month) for agent in (1, 2) for month in AUTUMN]
    return lambda *agents: data_with(
        employees=employees,
        deals=[deal(agent, month) for agent in agents for month in AUTUMN],
    )


def agent_months(df):
    return [
        (month.month, agent) for month, agent in values(df, "date_slice", "rieltor_id")
    ]


def run_definition(data_dir, name):
    return run_sql(data_dir, build_definition_sql(find_definition_files()[name]))


def test_create_in_new_session_leaves_existing_store_unchanged(spark, dealing, out_dir):
    initial_rows = values(create_store(spark, dealing(1), out_dir, NOVEMBER_CLOSE_DATE))
    rerun_df = create_store(
        spark.newSession(), dealing(1, 2), out_dir, date(2025, 12, 15)
    )
    assert values(rerun_df) == initial_rows
    assert agent_months(rerun_df) == [(11, 1)]


def test_empty_store_is_treated_as_existing_and_keeps_schema(spark, dealing, out_dir):
    create_store(spark, dealing(), out_dir, NOVEMBER_CLOSE_DATE)
    store_df = create_store(spark, dealing(1), out_dir, NOVEMBER_CLOSE_DATE)
    parquet_df = spark.sql(f"SELECT * FROM parquet.`{out_dir}/agent_slices`")
    assert store_df.isEmpty() and parquet_df.isEmpty()
    assert len(parquet_df.columns) == 20 and dict(parquet_df.dtypes) == dict(
        store_df.dtypes
    )


def test_create_discards_partitions_from_interrupted_create(spark, dealing, out_dir):
    with stopped_after(MonthlyTable, "replace"):
        create_store(spark, dealing(1), out_dir, NOVEMBER_CLOSE_DATE)
    assert agent_months(
        create_store(spark, dealing(1), out_dir, date(2025, 12, 15))
    ) == [(12, 1)]


def test_store_is_missing_after_interrupted_create(spark, dealing, out_dir):
    with stopped_after(MonthlyTable, "replace"):
        create_store(spark, dealing(1), out_dir, NOVEMBER_CLOSE_DATE)
    with pytest.raises(MissingStoreError):
        SliceStore(spark, out_dir).read()
    with pytest.raises(MissingStoreError):
        refresh_store(spark, dealing(1), out_dir, NOVEMBER_CLOSE_DATE)
    assert agent_months(
        create_store(spark, dealing(2), out_dir, NOVEMBER_CLOSE_DATE)
    ) == [(11, 2)]


def test_refresh_resolves_month_once_and_preserves_ids_in_other_months(
    spark, dealing, out_dir
):
    is_other_month = col("date_slice") != NOVEMBER
    rows_before = values(
        backfill_store(spark, dealing(1), out_dir, AUTUMN).filter(is_other_month)
    )
    for _ in range(2):
        store_df = refresh_store(spark, dealing(2), out_dir, as_of=DECEMBER)
    assert agent_months(store_df) == [(9, 1), (10, 1), (11, 2), (12, 1)]
    assert values(store_df.filter(is_other_month)) == rows_before


def test_partitions_with_empty_results_are_cleared(spark, dealing, out_dir):
    backfill_store(spark, dealing(1), out_dir, AUTUMN)
    refresh_store(spark, dealing(), out_dir, NOVEMBER_CLOSE_DATE)
    store_df = backfill_store(spark, dealing(), out_dir, MonthRange(SEPTEMBER, OCTOBER))
    assert agent_months(store_df) == [(12, 1)]


def test_backfill_resumes_after_last_completed_step_and_restarts_once_finished(
    spark, dealing, out_dir
):
    with stopped_after(
        MonthlyTable, "replace", lambda _table, _df, months: DECEMBER in months
    ):
        backfill_store(spark, dealing(1), out_dir, AUTUMN, months_per_step=2)
    resumed_df = backfill_store(spark, dealing(2), out_dir, AUTUMN)
    assert agent_months(resumed_df) == [(9, 1), (10, 1), (11, 2), (12, 2)]
    assert (
        values(backfill_store(spark, dealing(2), out_dir, AUTUMN), "rieltor_id")
        == [2] * 4
    )


def test_backfill_assigns_unique_slice_ids(spark, configure, awkward_dir, out_dir):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    backfill_store(
        spark, awkward_dir, out_dir, MonthRange(date(2024, 1, 1), DECEMBER), 12
    )
    store_df = refresh_store(spark, awkward_dir, out_dir, NOVEMBER_CLOSE_DATE)
    assert_same_table(
        store_df.drop("id"), query_shared_relations(awkward_dir, "FROM slices")
    )
    assert store_df.agg(count_distinct("id")).first()[0] == store_df.count()


def test_unified_feed_overwrites_only_requested_months(
    spark, dealing, data_with, out_dir
):
    unified_deal_feed(spark, dealing(1), out_dir, CommissionRule.BASE)
    cancelled_dir = data_with(
        interregional_commissions=[commission(2, deal_status="Отменена")]
    )
    months = MonthRange(NOVEMBER, DECEMBER)
    feed_df = unified_deal_feed(
        spark, cancelled_dir, out_dir, CommissionRule.BASE, months
    )
    assert agent_months(feed_df) == [(9, 1), (10, 1), (11, 2)]


def test_correction_replaces_entire_row_and_rewrites_only_its_partition(spark, out_dir):
    def upsert(*rows):
        current_deals.merge(spark.createDataFrame(arrow_table("deals", list(rows))))

    current_deals = CurrentDeals(spark, out_dir)
    original = deal(None, OCTOBER, note="first")
    upsert(deal(1, SEPTEMBER), original)
    september_files = list_data_files(
        f"{out_dir}/current_deals/first_load_month={SEPTEMBER}"
    )
    upsert(deal(None, OCTOBER, note=None, loaded_at=noon(DECEMBER)))
    upsert(original)
    corrected_df = current_deals.read().filter("rieltor_id IS NULL")
    assert values(corrected_df, "note", "loaded_at", "first_loaded_at") == [
        (None, noon(DECEMBER), original["loaded_at"])
    ]
    assert (
        list_data_files(f"{out_dir}/current_deals/first_load_month={SEPTEMBER}")
        == september_files
    )


def test_deal_merge_handles_out_of_order_and_interrupted_loads(
    spark, awkward_dir, out_dir
):
    deals_df = read_table(spark, awkward_dir, "deals")
    sort_keys = (
        "loaded_at",
        "date_deal_findep",
        "object_class",
        "city_name",
        "employee_group_0",
    )
    sort_keys += ("scripts_indicator", "note")
    expected = {}
    for row in sorted(
        deals_df.collect(), key=lambda r: [(r[c] is not None, r[c]) for c in sort_keys]
    ):
        record = expected.setdefault(
            (row.deal_id, row.rieltor_id, row.deal_type_sell_buyer),
            {"first_loaded_at": row.loaded_at},
        )
        record.update(row.asDict())

    merge_deal_loads(spark, awkward_dir, out_dir, AUTUMN)
    with stopped_after(MonthlyTable, "_overwrite_partitions"):
        CurrentDeals(spark, out_dir).merge(
            deals_df.filter(col("loaded_at") < datetime(2025, 6, 1))
        )
    merged_rows = merge_deal_loads(spark, awkward_dir, out_dir).collect()
    assert len(merged_rows) == len(expected)
    assert {row[:3]: row.asDict() for row in merged_rows} == expected


def test_deposit_merge_is_order_independent_and_idempotent(spark, awkward_dir, out_dir):
    history = DepositHistory(spark, out_dir)
    for _ in range(2):
        history.merge_current(read_table(spark, awkward_dir, "deposits"))
        history.merge_legacy(read_table(spark, awkward_dir, "legacy_deposits"))
    assert_same_table(
        history.read(), run_definition(awkward_dir, "deposit_history_merge")
    )


def test_incremental_assignment_history_matches_full_build(spark, awkward_dir, out_dir):
    employees_df = read_table(spark, awkward_dir, "employees")
    history = AssignmentHistory(spark, out_dir)
    for month in (1, 3, 3, 4, 2, 5):
        history.extend(employees_df, date(2025, month, 1))
    january_files = list_data_files(
        f"{out_dir}/assignment_history/last_month=2025-01-01"
    )
    with stopped_after(MonthlyTable, "_overwrite_partitions"):
        history.extend(employees_df, OCTOBER)
    result_df = assignment_history(spark, awkward_dir, out_dir)
    assert_same_table(result_df, run_definition(awkward_dir, "assignment_history"))
    assert (
        list_data_files(f"{out_dir}/assignment_history/last_month=2025-01-01")
        == january_files
    )


def test_latest_snapshot_without_primary_positions_closes_all_assignments(
    spark, data_with
):
    secondary_position = employee(1, DECEMBER, employee_status_priority=False)
    employees = [employee(1, OCTOBER), employee(1, NOVEMBER), secondary_position]
    history_df = assignment_history(spark, data_with(employees=employees))
    assert values(history_df, "valid_from", "valid_to", "version") == [
        (OCTOBER, DECEMBER, 1)
    ]
