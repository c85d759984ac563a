"""End-to-end tests for the CLI."""

from pathlib import Path

import pytest

from tenurebook.catalog import JOBS
from tenurebook.cli import STREAMS, main
from tests.rows import NOVEMBER, OCTOBER, SEPTEMBER, deal, deposit, employee, values


@pytest.fixture
def run(spark, data_with, out_dir):
    months = (SEPTEMBER, OCTOBER, NOVEMBER)
    data_dir = data_with(
        employees=[employee(1, month) for month in months],
        deals=[deal(1, month) for month in months],
        deposits=[deposit()],
    )
    return lambda *args: main([*args, "--data", data_dir, "--out", out_dir])


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_store_lifecycle(spark, run, out_dir, capsys):
    assert run("refresh") == 1
    assert "no finished store" in capsys.readouterr().err
    assert run("create", "--as-of", "2025-11-03") == 0
    assert run("refresh", "--as-of", "2025-11-04") == 0
    assert run("backfill", "--months", "2025-08..2025-09") == 0
    store_df = spark.read.parquet(f"{out_dir}/agent_slices")
    assert values(store_df, "date_slice") == [SEPTEMBER, OCTOBER, NOVEMBER]


@pytest.mark.parametrize(
    ("args", "written"),
    [
        (["close", "--as-of", "2025-12-02"], "2025-11/manifest"),
        (["report", "summary", "--as-of", "2025-12-02", "--rule", "base"], "summary"),
        (
            ["extract", "deals", "--as-of", "2025-12-02"],
            "deals_extract/deals_extract.csv",
        ),
        (
            ["corrections", "--months", "2025-11"],
            "current_deals/first_load_month=2025-11-01",
        ),
        (["sql", "SELECT * FROM deal_detail(DATE '2025-12-02')"], "query"),
        (["copy", "--since", "2025-11-01"], "deals.parquet/date_slice=2025-11-01"),
        (["publish", "from_the_command_line"], "agent_slices/date_slice=2025-11-01"),
        (["run", "roster_city_extract"], "roster_extract/roster_extract.csv"),
        (["run", "sales_roster"], "results/sales_roster"),
        (["run", "unified_deal_feed"], "strict_facts/date_slice=2025-11-01"),
    ],
)
def test_commands_write_to_output_dir(run, out_dir, args, written):
    assert run(*args) == 0
    assert Path(out_dir, written).exists()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_prints_output_table(run, capsys, name):
    assert run("stream", name) == 0
    assert "2025-11-" in capsys.readouterr().out


def test_run_accepts_as_of_and_writes_month_close_to_output_dir(run, out_dir):
    assert run("run", "month_close_run", "--as-of", "2025-11-02") == 0
    extracts = [f"{kind}_extract" for kind in ("roster", "deals", "deposits")]
    assert all(
        Path(out_dir, "2025-10", name).exists()
        for name in ["detail", "summary", *extracts]
    )
    assert Path(out_dir, f"agent_slices/date_slice={OCTOBER}").exists()


def test_run_accepts_month_range(spark, run, out_dir):
    assert run("run", "city_activity_trend", "--months", "2025-09..2025-10") == 0
    trend_df = spark.read.parquet(f"{out_dir}/results/city_activity_trend")
    assert values(trend_df, "date_slice") == [SEPTEMBER, OCTOBER]


@pytest.mark.parametrize(
    "args",
    [
        ["report", "slice", "--rule", "strict"],
        ["backfill", "--months", "2025-11..2025-01"],
        ["run", "sales_roster", "--as-of", "2025-11-02"],
    ],
)
def test_rejects_invalid_arguments(run, args):
    with pytest.raises(SystemExit, match="2"):
        run(*args)
