"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tenurebook.catalog import JOBS
from tenurebook.functions.months import month_of
from tenurebook.sources.tables import read_table
from tenurebook.stores.tenure_repair import tenure_record_repair
from tests.comparing import assert_same_table, plan_of
from tests.rows import NOVEMBER, OCTOBER, SEPTEMBER, add_file, deal, employee, values

ONE_MONTH_REPORTS = [
    "deal_detail_report",
    "deal_detail_routine",
    "experience_summary_report",
    "experience_summary_routine",
    "monthly_agent_slice",
]


@pytest.mark.parametrize("name", ONE_MONTH_REPORTS)
def test_tables_are_scanned_once_with_column_pruning_and_month_pushdown(
    spark, sample_dir, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 3
    for column in ("period", "date_deal_findep", "date_close_month"):
        assert any(
            f"({column},2025-11-01" in filters for filters in pushed_filters
        ), column
    assert "note" not in plan


@pytest.mark.parametrize("name", ["deal_detail_report", "experience_summary_routine"])
def test_month_partitioned_feed_is_pruned_to_one_partition(
    spark, sample_dir, tmp_path, name
):
    deals_df = read_table(spark, sample_dir, "deals")
    with_month_df = deals_df.withColumn("date_slice", month_of("date_deal_findep"))
    with_month_df.write.partitionBy("date_slice").parquet(f"{tmp_path}/deals.parquet")
    for table in ("employees.parquet", "interregional_commissions.parquet"):
        (tmp_path / table).symlink_to(f"{sample_dir}/{table}")
    result_df = JOBS[name](spark, str(tmp_path))
    assert re.search("PartitionFilters: .*date_slice.*2025-11-01", plan_of(result_df))
    assert_same_table(result_df, JOBS[name](spark, sample_dir).toArrow())


def test_roster_is_broadcast_only_below_threshold(spark, configure, sample_dir):
    def get_executed_plan():
        detail_df = JOBS["deal_detail_report"](spark, sample_dir)
        detail_df.collect()
        return plan_of(detail_df)

    assert "BroadcastHashJoin" in get_executed_plan()
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in get_executed_plan()


@pytest.mark.parametrize("name", ["top_agents_by_city", "approx_heavy_agents"])
def test_partial_top_n_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, sample_dir))
    )


@pytest.mark.usefixtures("as_if_large")
def test_aqe_splits_skewed_agent_partition_in_deal_detail_routine(
    spark, configure, data_with
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    data_dir = data_with(employees=[employee()])
    for _ in range(4):
        add_file(data_dir, "deals", [deal(city_name=str(i)) for i in range(1000)])
    detail_df = JOBS["deal_detail_routine"](spark, data_dir)
    assert len(detail_df.collect()) == 4000
    assert "skew=true" in plan_of(detail_df)


def test_heavy_agents_and_city_totals_share_one_scan(spark, sample_dir):
    result_df = JOBS["approx_heavy_agents"](spark, sample_dir)
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Union") == 1


def test_rollup_explodes_team_totals_instead_of_agent_rows(spark, data_with):
    assignments = [
        (1, 1, 1, 9),
        (1, 1, 1, 5),
        (1, 1, None, 2),
        (1, 2, 3, 9),
        (1, 2, 4, 1),
        (2, 5, 6, 9),
    ]
    columns = ("hrm_id", "hsd_id", "msd_id", "experience_month")
    employees = [
        employee(**dict(zip(columns, assignment))) for assignment in assignments
    ]
    rollup_df = JOBS["management_rollup"](
        spark, data_with(employees=employees, deals=[deal(), deal()])
    )
    (explode_input,) = re.findall(r"\) Generate.*\n(Input .*)", plan_of(rollup_df))
    assert "rieltor_id" not in explode_input
    assert set(values(rollup_df, "roster_agents", "active_agents", "deal_count")) == {
        (1, 1, 2)
    }
    newcomers = {
        "company": [1],
        "hrm": [0, 1],
        "hsd": [0, 1, 1],
        "msd": [0, 0, 0, 1, 1],
    }
    expected = [
        (level, count) for level, counts in newcomers.items() for count in counts
    ]
    assert values(rollup_df, "level", "newcomers") == expected


def test_valid_tenures_bypass_repair_join(spark, data_with, monkeypatch):
    months = list(enumerate((SEPTEMBER, OCTOBER, NOVEMBER)))
    employees = [
        employee(n, month, experience_month=tenure)
        for n in range(100)
        for tenure, month in months
    ]
    employees += [employee(1, experience_month=None)] * 2
    dataframe_cls = type(spark.range(0))
    join_input_counts = []
    original_join = dataframe_cls.join

    def spy_join(left_df, right_df, *args):
        if "employee_name" in left_df.columns and "start" in right_df.columns:
            join_input_counts.append(left_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    changes_df = tenure_record_repair(spark, data_with(employees=employees))
    assert values(changes_df, "employee_id", "recorded_tenure", "repaired_tenure") == [
        (1, None, 2)
    ]
    assert 3 <= join_input_counts[-1] < 20
