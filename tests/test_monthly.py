"""Test monthly reports, routines, extracts and month-end close against hand-computed results."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tenurebook.functions.months import reporting_month
from tenurebook.functions.rules import CommissionRule
from tenurebook.plans.monthly import close
from tenurebook.plans.monthly.close import close_month
from tenurebook.plans.monthly.extracts import (
    export_deals,
    export_deposits,
    export_roster,
)
from tenurebook.plans.monthly.reports import (
    month_deal_count,
    month_detail,
    month_slice,
    month_summary,
)
from tenurebook.plans.monthly.routines import call_routine, register_routines
from tenurebook.sources.footers import SourceError
from tests.comparing import assert_same_table
from tests.rows import (
    NOVEMBER_CLOSE_DATE,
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


@pytest.fixture
def agency(data_with):
    """Agents 1 and 2 share a name. Agent 2 is duplicated, 3 has no valid deals, 4 has no band."""
    return data_with(
        employees=[
            employee(1, employee_name="Namesake", experience_month=2),
            *[employee(2, employee_name="Namesake")] * 2,
            employee(3, city_name='Elm, "South"', experience_month=5),
            employee(4, city_name="Fir", experience_month=None),
            employee(1, OCTOBER),
        ],
        deals=[
            deal(1, date_deal_findep=datetime(2025, 11, 1)),
            deal(1, date_deal_findep=datetime(2025, 11, 30, 23, 59, 59, 999_999)),
            deal(1, date_deal_findep=datetime(2025, 12, 1)),
            deal(1, OCTOBER),
            deal(2),
            deal(3, object_class="Гараж"),
            deal(None),
        ],
        interregional_commissions=[
            commission(4),
            commission(1, deal_status="Отменена"),
        ],
        deposits=[deposit(3), deposit(1, deposit_status="Возвращен")],
    )


def test_deal_count_covers_full_month_regardless_of_agent_or_class(spark, agency):
    assert values(month_deal_count(spark, agency, NOVEMBER_CLOSE_DATE)) == [
        (NOVEMBER, 6)
    ]
    base_rule_df = month_deal_count(
        spark, agency, NOVEMBER_CLOSE_DATE, CommissionRule.BASE
    )
    assert values(base_rule_df) == [(NOVEMBER, 7)]


def test_detail_uses_deal_city_and_fans_out_on_duplicate_roster_rows(spark, agency):
    detail_df = month_detail(spark, agency, NOVEMBER_CLOSE_DATE)
    expected = [(1, "Alder")] * 2 + [(2, "Alder")] * 2 + [(4, "Birch")]
    assert values(detail_df, "rieltor_id", "city_name") == expected


def test_summary_sums_tenure_over_deals_and_merges_agents_with_same_name(spark, agency):
    columns = (
        "experience_ten_days",
        "experience",
        "experience_0_3",
        "experience_6_plus",
    )
    merged_df = month_summary(spark, agency, NOVEMBER_CLOSE_DATE)
    assert values(merged_df, *columns) == [(None, 0, 0, 0), (24, 4, 2, 2)]
    split_df = month_summary(spark, agency, NOVEMBER_CLOSE_DATE, split_namesakes=True)
    assert values(split_df, *columns) == [(None, 0, 0, 0), (4, 2, 2, 0), (20, 2, 0, 2)]


def test_slice_uses_agent_city_and_separates_interregional_flags(spark, agency):
    columns = ("rieltor_id", "city_name", "commercial", "new_building", "experience")
    assert values(month_slice(spark, agency, NOVEMBER_CLOSE_DATE), *columns) == [
        (1, "Alder", True, False, "0_3"),
        (2, "Alder", False, False, "6_plus"),
        (4, "Fir", True, False, None),
    ]


def test_reports_and_routines_default_to_today(spark, data_with):
    month = reporting_month()
    data_dir = data_with(employees=[employee(1, month)], deals=[deal(1, month)])
    assert values(month_slice(spark, data_dir), "date_slice") == [month]
    assert values(call_routine(spark, data_dir, "agent_slice"), "date_slice") == [month]
    assert values(spark.sql("SELECT * FROM agent_slice()"), "date_slice") == [month]


@pytest.mark.parametrize("as_of", [date(2025, 1, 3), date(2025, 11, 4)])
def test_sql_routines_match_reports(spark, awkward_dir, as_of):
    register_routines(spark, awkward_dir)
    reports = {
        "deal_detail": month_detail(spark, awkward_dir, as_of, CommissionRule.PATTERN),
        "experience_summary": month_summary(
            spark, awkward_dir, as_of, CommissionRule.BASE
        ),
        "agent_slice": month_slice(spark, awkward_dir, as_of),
    }
    for name, report_df in reports.items():
        routine_df = spark.sql(f"SELECT * FROM {name}(as_of => DATE '{as_of}')")
        assert_same_table(routine_df, report_df.toArrow())
        assert not routine_df.isEmpty()


def test_roster_extract_matches_expected_bytes(spark, agency, out_dir):
    export_roster(spark, agency, out_dir, NOVEMBER_CLOSE_DATE)
    (csv_path,) = Path(out_dir).rglob("*.csv")
    assert csv_path.read_bytes() == (
        b"city_name,experience_0_3,experience_3_6,experience_6_plus,sum,date_slice\n"
        b"Alder,1,,1,2,2025-11-01\n"
        b'"Elm, ""South""",,1,,1,2025-11-01\n'
    )


def test_deals_extract_counts_agents_not_deals(spark, agency, out_dir):
    extract_df = export_deals(spark, agency, out_dir, NOVEMBER_CLOSE_DATE)
    assert values(extract_df, "city_name", "sum", "date_deal") == [
        ("Alder", 2, NOVEMBER)
    ]


def test_deposits_extract_accepts_custom_filter(spark, agency, out_dir):
    assert export_deposits(spark, agency, out_dir, NOVEMBER_CLOSE_DATE).count() == 2
    is_refunded = col("deposit_status") == "Возвращен"
    extract_df = export_deposits(
        spark, agency, out_dir, NOVEMBER_CLOSE_DATE, is_refunded
    )
    assert values(extract_df, "city_name") == ["Alder"]


NOVEMBER_MANIFEST = [
    ("deals_extract", NOVEMBER, 1),
    ("deposits_extract", NOVEMBER, 2),
    ("detail", NOVEMBER, 5),
    ("roster_extract", NOVEMBER, 2),
    ("slice", NOVEMBER, 3),
    ("summary", NOVEMBER, 2),
]


def test_close_adds_partition_and_reports_roster_duplicates(
    spark, agency, out_dir, caplog
):
    close_month(spark, agency, out_dir, date(2025, 11, 2))
    assert (
        values(close_month(spark, agency, out_dir, NOVEMBER_CLOSE_DATE))
        == NOVEMBER_MANIFEST
    )
    store_df = spark.read.parquet(f"{out_dir}/agent_slices")
    assert values(store_df, "date_slice") == [OCTOBER, *[NOVEMBER] * 3]
    assert values(spark.read.parquet(f"{out_dir}/2025-11/roster_conflicts")) == [
        (NOVEMBER, 2, 2)
    ]
    assert "listed more than once" in caplog.text


def test_interrupted_close_leaves_manifest_missing_or_empty_until_rerun(
    spark, agency, out_dir
):
    manifest_path = Path(out_dir, "2025-11/manifest")
    with stopped_after(close, "write_city_extract"):
        close_month(spark, agency, out_dir, NOVEMBER_CLOSE_DATE)
    assert not manifest_path.exists()
    assert (
        values(close_month(spark, agency, out_dir, NOVEMBER_CLOSE_DATE))
        == NOVEMBER_MANIFEST
    )
    with stopped_after(close, "write_city_extract"):
        close_month(spark, agency, out_dir, NOVEMBER_CLOSE_DATE)
    assert spark.read.parquet(str(manifest_path)).isEmpty()


def test_close_fails_before_writing_if_second_file_has_invalid_schema(
    spark, agency, out_dir
):
    close_month(spark, agency, out_dir, NOVEMBER_CLOSE_DATE)
    published_files = list_data_files(out_dir)
    add_file(agency, "deals", [deal()], without="employee_group_0")
    with pytest.raises(SourceError, match="1.parquet: employee_group_0"):
        close_month(spark, agency, out_dir, NOVEMBER_CLOSE_DATE)
    assert list_data_files(out_dir) == published_files


def test_routine_sources_are_isolated_by_data_dir(spark, agency, data_with):
    register_routines(spark, agency)
    call_routine(
        spark, data_with(employees=[employee(1)]), "agent_slice", NOVEMBER_CLOSE_DATE
    )
    assert (
        spark.sql(f"SELECT * FROM deal_detail(DATE '{NOVEMBER_CLOSE_DATE}')").count()
        == 5
    )
