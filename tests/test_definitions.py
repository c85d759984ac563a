"""Test jobs against their reference SQL definitions and on empty tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tenurebook.catalog import JOBS
from tenurebook.plans.definitions import find_definition_files, build_definition_sql
from tests.comparing import assert_same_table, plan_of, run_sql

DEFINITIONS = find_definition_files()
# These jobs need Python UDFs for Unicode normalisation, graph path compression or band cut search.
JOBS_WITH_PYTHON = {
    "city_name_matching",
    "co_deal_networks",
    "rehire_identity_linking",
    "returner_band_corrections",
    "tenure_band_cut_fit",
}


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during a test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def verify_and_count_rows(result_df, data_dir, job_name):
    """Check the result against the job's SQL definition, if any, and return its row count."""
    if job_name not in DEFINITIONS:
        return len(result_df.collect())
    expected = run_sql(data_dir, build_definition_sql(DEFINITIONS[job_name]))
    assert_same_table(result_df, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS)
def test_on_sample_tables_without_cross_joins_or_unexpected_udfs(
    spark, sample_dir, written, name
):
    result_df = JOBS[name](spark, sample_dir)
    assert verify_and_count_rows(result_df, sample_dir, name) > 0
    plans = "".join(map(plan_of, [*written, result_df]))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert bool(re.search("ArrowEvalPython|InArrow|InPandas", plans)) == (
        name in JOBS_WITH_PYTHON
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", DEFINITIONS)
def test_on_edge_case_tables_with_split_joins_in_non_default_time_zone(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert verify_and_count_rows(JOBS[name](spark, awkward_dir), awkward_dir, name) > 0


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_dir, name):
    row_counts = {"monthly_deal_count": 1, "month_close_run": 6}
    assert verify_and_count_rows(
        JOBS[name](spark, empty_dir), empty_dir, name
    ) == row_counts.get(name, 0)
