"""Test published outputs: month-partitioned copies, repaired snapshots and the reporting schema."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tenurebook.dataset import SalesData
from tenurebook.plans.monthly.close import close_month
from tenurebook.plans.monthly.reporting_schema import publish_schema
from tenurebook.plans.monthly.reports import month_detail
from tenurebook.plans.monthly.routines import ROUTINES, call_routine
from tenurebook.sources.footers import SourceError
from tenurebook.sources.monthly_table import BatchLog, MonthlyTable
from tenurebook.sources.schemas import MONTH_DATE_COLUMNS
from tenurebook.stores.agent_slices import refresh_store
from tenurebook.stores.month_copies import copy_incremental_load, describe_copies
from tenurebook.stores.tenure_repair import tenure_record_repair
from tests.comparing import assert_same_table
from tests.rows import (
    NOVEMBER_CLOSE_DATE,
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    add_file,
    arrow_table,
    deal,
    employee,
    values,
)
from tests.stops import list_data_files, stopped_after


def test_copies_match_sources_after_interrupted_load_is_retried(
    spark, awkward_dir, out_dir
):
    copy_incremental_load(spark, awkward_dir, out_dir, before=DECEMBER)
    with stopped_after(BatchLog, "append"):
        copy_incremental_load(spark, awkward_dir, out_dir, since=DECEMBER)
    copy_incremental_load(spark, awkward_dir, out_dir, since=DECEMBER)
    for table_name in MONTH_DATE_COLUMNS:
        source_df = SalesData(spark, awkward_dir).table(table_name)
        assert_same_table(
            SalesData(spark, out_dir).table(table_name), source_df.toArrow()
        )


def test_load_writes_only_affected_months_and_nothing_on_invalid_source(
    spark, data_with, out_dir
):
    late_deal = deal(2, loaded_at=datetime(2025, 12, 1))
    data_dir = data_with(
        deals=[deal(1, OCTOBER), deal(1), late_deal, deal(date_deal_findep=None)]
    )
    copy_incremental_load(spark, data_dir, out_dir, before=DECEMBER)
    initial_files = list_data_files(out_dir)
    copy_incremental_load(spark, data_dir, out_dir, since=DECEMBER)
    all_files = list_data_files(out_dir)
    assert initial_files < all_files
    counts = values(
        describe_copies(spark, out_dir, DECEMBER),
        "date_slice",
        "row_count",
        "load_rows",
    )
    assert counts == [(None, 1, 0), (OCTOBER, 1, 0), (NOVEMBER, 2, 1)]

    add_file(data_dir, "deposits", [], without="loaded_at")
    with pytest.raises(SourceError, match="deposits.parquet/1.parquet"):
        copy_incremental_load(spark, data_dir, out_dir, since=DECEMBER)
    with pytest.raises(SourceError, match="another folder"):
        copy_incremental_load(spark, out_dir, out_dir)
    assert list_data_files(out_dir) == all_files


def test_month_close_on_copies_reads_only_target_partition(
    spark, awkward_dir, tmp_path
):
    copies_dir = str(tmp_path / "copies")
    copy_incremental_load(spark, awkward_dir, copies_dir)
    # Deliberately corrupt the other months' files so that any attempt to read them fails.
    for file in list_data_files(copies_dir):
        if f"date_slice={NOVEMBER}" not in file.parts:
            Path(file).write_bytes(b"spoiled")

    def run_jobs(data_dir, out_dir):
        manifest = values(close_month(spark, data_dir, out_dir, NOVEMBER_CLOSE_DATE))
        store_df = refresh_store(spark, data_dir, out_dir, NOVEMBER_CLOSE_DATE).drop(
            "id"
        )
        summary_df = call_routine(
            spark, data_dir, "experience_summary", NOVEMBER_CLOSE_DATE
        )
        detail_df = month_detail(spark, data_dir, NOVEMBER_CLOSE_DATE)
        return manifest, values(store_df), values(summary_df), values(detail_df)

    assert run_jobs(copies_dir, f"{tmp_path}/a") == run_jobs(
        awkward_dir, f"{tmp_path}/b"
    )


def test_tenure_repair_requires_clear_majority(spark, data_with, out_dir):
    months = (date(2025, 8, 1), SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER)
    tenures = {
        1: (1, 2, 3, None, 900),
        2: (5, 6, 0, 1, None),
        3: (None, None, None, 4, None),
    }
    employees = [
        employee(agent, month, experience_month=tenure)
        for agent in tenures
        for month, tenure in zip(months, tenures[agent], strict=True)
    ]
    employees += [
        employees[3],
        *[employees[4]] * 5,
        employee(1, date(2025, 11, 2), experience_month=77),
    ]
    data_dir = data_with(employees=employees, deals=[deal(1)])
    changes_df = tenure_record_repair(spark, data_dir, out_dir).drop("date_employment")
    assert values(changes_df) == [
        (1, NOVEMBER, None, 4, None, "experience_3_6"),
        (1, DECEMBER, 900, 5, "experience_6_plus", "experience_3_6"),
    ]
    employees[3]["experience_month"], employees[4]["experience_month"] = 4, 5
    assert_same_table(
        SalesData(spark, out_dir).table("employees"),
        arrow_table("employees", employees),
    )
    detail_df = month_detail(spark, f"{out_dir},{data_dir}", NOVEMBER_CLOSE_DATE)
    assert values(detail_df, "experience") == ["experience_3_6"] * 2


def test_published_routines_match_temporary_routines_in_new_session(
    spark, awkward_dir, out_dir
):
    publish_schema(spark, "lasting", awkward_dir, out_dir, NOVEMBER_CLOSE_DATE)
    session = spark.newSession()
    session.sql("USE lasting")
    for name in ROUTINES:
        result_df = session.sql(f"SELECT * FROM {name}(DATE '{NOVEMBER_CLOSE_DATE}')")
        assert_same_table(
            result_df,
            call_routine(spark, awkward_dir, name, NOVEMBER_CLOSE_DATE).toArrow(),
        )


def test_published_schemas_read_current_data_from_own_directories(
    spark, data_with, tmp_path
):
    employees = [
        employee(agent, month) for agent in (1, 2) for month in (NOVEMBER, DECEMBER)
    ]
    north_dir = data_with(employees=employees)
    south_dir = data_with(employees=employees, deals=[deal(2)])
    assert (
        len(
            publish_schema(
                spark, "north", north_dir, f"{tmp_path}/n", NOVEMBER_CLOSE_DATE
            ).columns
        )
        == 20
    )
    publish_schema(spark, "south", south_dir, f"{tmp_path}/s", NOVEMBER_CLOSE_DATE)
    session = spark.newSession()
    assert session.table("north.agent_slices").isEmpty()
    session.sql("USE north")
    assert session.sql("SELECT * FROM deal_detail()").isEmpty()

    add_file(north_dir, "deals", [deal(1), deal(1, DECEMBER)])
    for as_of in (NOVEMBER_CLOSE_DATE, date(2025, 12, 15)):
        refresh_store(spark, north_dir, f"{tmp_path}/n", as_of)
    stored_rows = values(
        session.table("north.agent_slices"), "date_slice", "rieltor_id", "id"
    )
    assert [row[:2] for row in stored_rows] == [(NOVEMBER, 1), (DECEMBER, 1)]
    republished_df = publish_schema(spark, "north", north_dir, f"{tmp_path}/n")
    assert values(republished_df, "date_slice", "rieltor_id", "id") == stored_rows
    for schema, agent in (("north", 1), ("south", 2)):
        session.sql(f"USE {schema}")
        detail_df = session.sql(
            f"SELECT * FROM deal_detail(DATE '{NOVEMBER_CLOSE_DATE}')"
        )
        assert values(detail_df, "rieltor_id") == [agent]


def test_store_is_not_published_after_interrupted_create(spark, data_with, out_dir):
    data_dir = data_with(employees=[employee()], deals=[deal()])
    with stopped_after(MonthlyTable, "replace"):
        publish_schema(spark, "stopped", data_dir, out_dir, NOVEMBER_CLOSE_DATE)
    with pytest.raises(AnalysisException):
        spark.table("stopped.agent_slices")
