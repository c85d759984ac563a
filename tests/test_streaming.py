"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from datetime import date, datetime

import pytest

from tenurebook.sources.footers import SourceError
from tenurebook.sources.monthly_table import BatchLog, MergedTable
from tenurebook.sources.tables import read_table, stream_table
from tenurebook.streaming import reports
from tenurebook.streaming.ingest import land_deals
from tenurebook.streaming.matching import match_deposits
from tenurebook.streaming.reports import (
    follow_agent_slices,
    follow_daily_counts,
    follow_deal_detail,
)
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_table, query_shared_relations
from tests.rows import (
    NOVEMBER,
    OCTOBER,
    add_file,
    commission,
    deal,
    deposit,
    employee,
    values,
)
from tests.stops import list_data_files, stopped_after

FEEDS = ("deals", "interregional_commissions", "deposits")


def open_streams(spark, data_dir, *table_names):
    return [
        stream_table(spark, data_dir, name, files_per_batch=1) for name in table_names
    ]


def slices(spark, data_dir, out_dir):
    employees = read_table(spark, data_dir, "employees")
    return follow_agent_slices(
        *open_streams(spark, data_dir, *FEEDS[:2]), employees, out_dir
    )


def detail(spark, data_dir, out_dir):
    employees = read_table(spark, data_dir, "employees")
    return follow_deal_detail(
        *open_streams(spark, data_dir, *FEEDS[:2]), employees, out_dir
    )


def daily_counts(spark, data_dir, out_dir):
    return follow_daily_counts(*open_streams(spark, data_dir, *FEEDS[:2]), out_dir)


def landed(spark, data_dir, out_dir):
    return land_deals(*open_streams(spark, data_dir, "deals"), out_dir)


def matches(spark, data_dir, out_dir):
    return match_deposits(*open_streams(spark, data_dir, "deposits", "deals"), out_dir)


EXPECTED = {
    slices: "FROM slices",
    detail: """
        SELECT * EXCLUDE (date_slice, rule_pattern, rule_strict) FROM details WHERE rule_strict
    """,
    daily_counts: """
        SELECT
            deal_date::DATE AS deal_day, city_name,
            count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count
        FROM strict_facts GROUP BY ALL
    """,
    landed: "SELECT DISTINCT * EXCLUDE (loaded_at) FROM deals",
    matches: """
        SELECT DISTINCT
            deposit_id, deal_id, rieltor_id, date_deposit, deal_date::DATE AS deal_day,
            (deal_day - date_deposit)::INT AS wait_days
        FROM counted_deposits JOIN local_facts USING (deal_id, rieltor_id)
        WHERE wait_days BETWEEN 0 AND 90
    """,
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", EXPECTED)
def test_replaying_uncommitted_batch_is_idempotent(spark, data_with, out_dir, job):
    tables = generate_edge_case_tables(seed=2)
    data_dir = data_with(**tables | {feed: tables[feed][0::3] for feed in FEEDS})
    job(spark, data_dir, out_dir)

    for feed in FEEDS:
        add_file(data_dir, feed, tables[feed][1::3])
    last_write = (MergedTable, "merge") if job is slices else (BatchLog, "append")
    with stopped_after(*last_write):
        job(spark, data_dir, out_dir)

    for feed in FEEDS:
        add_file(data_dir, feed, tables[feed][2::3])
    expected = query_shared_relations(data_dir, EXPECTED[job])
    assert expected.num_rows > 0
    assert_same_table(job(spark, data_dir, out_dir), expected)


@pytest.mark.parametrize("job", EXPECTED)
def test_empty_feeds_produce_empty_tables(spark, empty_dir, out_dir, job):
    assert_same_table(
        job(spark, empty_dir, out_dir), query_shared_relations(empty_dir, EXPECTED[job])
    )


def test_streams_single_file_table(spark, sample_dir, out_dir):
    assert_same_table(
        landed(spark, sample_dir, out_dir),
        query_shared_relations(sample_dir, EXPECTED[landed]),
    )


def test_late_fact_sets_flag_without_rewriting_other_partitions(
    spark, data_with, out_dir
):
    data_dir = data_with(
        employees=[employee(1, OCTOBER), employee(1)], deals=[deal(1, OCTOBER), deal(1)]
    )
    slices(spark, data_dir, out_dir)
    november_files = list_data_files(
        f"{out_dir}/live_agent_slices/date_slice={NOVEMBER}"
    )
    add_file(
        data_dir, FEEDS[1], [commission(1, OCTOBER, loaded_at=datetime(2030, 1, 1))]
    )
    slices_df = slices(spark, data_dir, out_dir)
    flags = values(slices_df, "date_slice", "secondary_apartment", "commercial")
    assert flags == [(OCTOBER, True, True), (NOVEMBER, True, False)]
    assert (
        list_data_files(f"{out_dir}/live_agent_slices/date_slice={NOVEMBER}")
        == november_files
    )


def record_roster_sizes(monkeypatch, operator_name):
    """Spy on a report operator and return a list that records each call's roster row count."""
    sizes = []
    original = getattr(reports, operator_name)

    def spy(facts, agents):
        sizes.append(agents.count())
        return original(facts, agents)

    monkeypatch.setattr(reports, operator_name, spy)
    return sizes


def test_slices_are_recomputed_only_for_agents_in_batch(
    spark, data_with, out_dir, monkeypatch
):
    employees = [*map(employee, range(200)), employee(1), employee(1, msd_id=None)]
    data_dir = data_with(
        employees=employees, deals=[deal(agent) for agent in range(150)]
    )
    slices(spark, data_dir, out_dir)
    add_file(data_dir, FEEDS[1], [commission(1), commission(199), commission(None)])
    sizes = record_roster_sizes(monkeypatch, "agent_slice")
    assert_same_table(
        slices(spark, data_dir, out_dir),
        query_shared_relations(data_dir, EXPECTED[slices]),
    )
    assert 4 <= sum(sizes) < 20


def test_deal_detail_joins_only_agents_in_batch(spark, data_with, out_dir, monkeypatch):
    employees = [
        employee(agent, month)
        for agent in (*range(200), 1)
        for month in (OCTOBER, NOVEMBER)
    ]
    data_dir = data_with(
        employees=employees, deals=[deal(1), deal(1), deal(2, OCTOBER), deal(None)]
    )
    sizes = record_roster_sizes(monkeypatch, "deal_detail")
    assert_same_table(
        detail(spark, data_dir, out_dir),
        query_shared_relations(data_dir, EXPECTED[detail]),
    )
    assert 3 <= sum(sizes) < 20


def test_late_facts_are_counted_and_stored_separately(spark, data_with, out_dir):
    load_times = [datetime(2025, 12, 3, 23, 59, 59, 999_999), datetime(2025, 12, 4)]
    data_dir = data_with(deals=[deal(loaded_at=load_time) for load_time in load_times])
    assert values(daily_counts(spark, data_dir, out_dir)) == [
        (date(2025, 11, 15), "Alder", 1, 1)
    ]
    assert (
        values(spark.read.parquet(f"{out_dir}/late_facts"), "loaded_at")
        == load_times[1:]
    )


def test_deduplication_preserves_near_duplicate_deals(spark, data_with, out_dir):
    versions = [
        deal(note=None),
        deal(note=""),
        deal(note="null"),
        deal(city_name=None, note="Alder"),
        deal(date_deal_findep=datetime(2025, 11, 15, 12, 0, 0, 1)),
    ]
    data_dir = data_with(deals=versions[:2])
    add_file(
        data_dir,
        "deals",
        [row | {"loaded_at": datetime(2030, 1, 1)} for row in versions],
    )
    assert landed(spark, data_dir, out_dir).count() == len(versions)


@pytest.mark.parametrize("first", ["deals", "deposits"])
def test_matches_within_ninety_days_in_either_arrival_order(
    spark, data_with, out_dir, first
):
    rows_by_feed = {
        "deposits": [deposit(date_deposit=date(2025, 1, 31))],
        "deals": [
            deal(date_deal_findep=datetime(2025, *day))
            for day in [(1, 30), (5, 1), (5, 2)]
        ],
    }
    data_dir = data_with(**{first: rows_by_feed[first]})
    assert matches(spark, data_dir, out_dir).isEmpty()
    for feed, rows in rows_by_feed.items():
        if feed != first:
            add_file(data_dir, feed, rows * 2)
    assert values(matches(spark, data_dir, out_dir), "wait_days") == [90]


@pytest.mark.parametrize("job", [slices, detail])
def test_facts_join_late_snapshot_after_restart(spark, data_with, out_dir, job):
    deals = [deal(1, OCTOBER), deal(2, OCTOBER), deal(1), deal(1)]
    data_dir = data_with(employees=[employee(1, OCTOBER)], deals=deals)
    assert job(spark, data_dir, out_dir).count() == 1

    add_file(data_dir, "employees", [employee(1), employee(2, OCTOBER)])
    add_file(data_dir, "deals", [deal(1, object_class="Загородная")])
    first_write = (
        (MergedTable, "replace") if job is slices else (BatchLog, "rewrite_month")
    )
    with stopped_after(*first_write):
        job(spark, data_dir, out_dir)
    assert_same_table(
        job(spark, data_dir, out_dir), query_shared_relations(data_dir, EXPECTED[job])
    )


def test_stream_fails_when_new_file_is_missing_column(spark, data_with, out_dir):
    data_dir = data_with(deals=[deal(1)])
    (deals,) = open_streams(spark, data_dir, "deals")
    land_deals(deals, out_dir)
    files_before = list_data_files(out_dir)
    add_file(data_dir, "deals", [deal(2)], without="employee_group_0")
    for _ in range(2):
        with pytest.raises(SourceError, match="1.parquet: employee_group_0"):
            land_deals(deals, out_dir)
    assert list_data_files(out_dir) == files_before
