"""Test reading source tables and writing CSV extracts and month-partitioned tables."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tenurebook.dataset import SalesData
from tenurebook.sources.csv_extract import read_extract, save_extract
from tenurebook.sources.footers import SourceError
from tenurebook.sources.monthly_table import BatchLog, MergedTable, MonthlyTable
from tenurebook.sources.tables import read_table, stream_table
from tenurebook.sources.workspace import (
    discard_intermediates,
    materialize,
    new_scratch_path,
    save_table,
    get_shared_root,
)
from tests.rows import NOVEMBER, OCTOBER, add_file, arrow_table, deal, values
from tests.stops import list_data_files, stopped_after

COUNTS_SCHEMA = "date_slice date, n bigint"


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), COUNTS_SCHEMA)


def add_up(rows):
    return rows.groupBy("date_slice").agg(F.sum("n").alias("n"))


def test_batch_and_stream_reads_reject_missing_and_mistyped_columns(spark, tmp_path):
    table = arrow_table("deals", [deal()]).drop_columns(["note", "rieltor_id"])
    pq.write_table(
        table.append_column("rieltor_id", pa.array(["1"])), tmp_path / "deals.parquet"
    )
    message = "rieltor_id should be bigint but is string; note should be string but is missing"
    with pytest.raises(SourceError, match=message):
        read_table(spark, str(tmp_path), "deals")
    with pytest.raises(SourceError, match=message):
        stream_table(spark, str(tmp_path), "deals", files_per_batch=1)


@pytest.mark.parametrize("folder", ["", "date_slice=2025-11-01/batch_id=3"])
@pytest.mark.parametrize("replacement", [None, pa.array([1], pa.int32())])
def test_schema_mismatch_in_any_file_reports_file_name(
    spark, tmp_path, folder, replacement
):
    table = arrow_table("deals", [deal()])
    path = tmp_path / "a b" / "deals.parquet" / folder
    path.mkdir(parents=True)
    for i in range(3):
        pq.write_table(table, path / f"{i}.parquet")
    assert read_table(spark, str(tmp_path / "a b"), "deals").count() == 3

    bad_table = table.drop_columns("deal_id")
    bad_table = (
        bad_table.append_column("deal_id", replacement) if replacement else bad_table
    )
    pq.write_table(bad_table, path / "1.parquet")
    with pytest.raises(
        SourceError, match="1.parquet: deal_id should be bigint but is (missing|int)"
    ):
        read_table(spark, str(tmp_path / "a b"), "deals")


def test_schemas_are_validated_on_filesystem_only_spark_can_access(
    spark, configure, data_with
):
    data_dir = data_with(deals=[deal()])
    add_file(data_dir, "deals", [deal()])
    configure("fs.viewfs.mounttable.agency.link./data", f"file://{data_dir}")
    assert read_table(spark, "viewfs://agency/data", "deals").count() == 2
    add_file(data_dir, "deals", [deal()], without="note")
    with pytest.raises(SourceError, match="2.parquet: note"):
        read_table(spark, "viewfs://agency/data", "deals")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="deals.parquet does not exist"):
        read_table(spark, str(tmp_path), "deals")


def test_undeclared_columns_are_ignored(spark, tmp_path):
    table = arrow_table("deals", [deal()])
    pq.write_table(
        table.add_column(0, "extra", pa.array([1])), tmp_path / "deals.parquet"
    )
    assert SalesData(spark, str(tmp_path)).table("deals").columns == table.column_names


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "deals.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "deals").count() == 0


def test_intermediates_use_checkpoint_dir_and_cleanup_preserves_results(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    result_df = save_table(spark.range(3), new_scratch_path(spark, "result"), "rows")
    files_before = list_data_files(checkpoint_dir)
    assert materialize(result_df).count() == 3
    intermediate_files = list_data_files(checkpoint_dir) - files_before
    discard_intermediates()
    assert intermediate_files and not intermediate_files & list_data_files(
        checkpoint_dir
    )
    assert result_df.count() == 3


def test_modified_table_is_revalidated(spark, tmp_path):
    table = arrow_table("deals", [deal()])
    pq.write_table(table, tmp_path / "deals.parquet")
    read_table(spark, str(tmp_path), "deals")
    pq.write_table(table.drop_columns("note"), tmp_path / "deals.parquet")
    with pytest.raises(SourceError, match="note"):
        read_table(spark, str(tmp_path), "deals")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_extract_round_trip_preserves_values(spark, out_dir):
    names = [
        "",
        " a ",
        '"q',
        "#h",
        "a,b",
        "b\\",
        "c\r\nr",
        "c\rr",
        "name",
        "\xa0n",
        "￮",
        "🏠",
    ]
    unsorted_rows = [(name, None) for name in [*reversed(names), None]]
    df = spark.createDataFrame(unsorted_rows, "name string, n int")
    assert values(save_extract(df, out_dir, "odd", "name"), "name") == [None, *names]
    with open(f"{out_dir}/odd/odd.csv", encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["name", "n"],
            *([name, ""] for name in ["", *names]),
        ]


def test_empty_extract_includes_header(counts, out_dir):
    assert save_extract(counts(), out_dir, "none", "n").count() == 0
    assert Path(out_dir, "none/none.csv").read_bytes() == b"date_slice,n\n"


def test_read_extract_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "foreign.csv").write_text("month,total\n2025-11-01,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_extract(spark, str(tmp_path / "foreign.csv"), COUNTS_SCHEMA).collect()


@pytest.mark.parametrize("month", [NOVEMBER, date(25, 11, 1), None])
def test_replace_overwrites_or_clears_only_target_partition(
    spark, counts, out_dir, month
):
    table = MonthlyTable(spark, out_dir, COUNTS_SCHEMA)
    table.replace(counts((OCTOBER, 1), (month, 2)))
    october_files = list_data_files(f"{out_dir}/date_slice={OCTOBER}")
    table.replace(counts((month, 3)), [month])
    assert values(table.read([month])) == [(month, 3)]
    table.replace(counts(), [month])
    assert values(table.read()) == [(OCTOBER, 1)]
    assert list_data_files(f"{out_dir}/date_slice={OCTOBER}") == october_files


def test_failed_replace_preserves_existing_rows(spark, counts, out_dir):
    table = MonthlyTable(spark, out_dir, COUNTS_SCHEMA)
    table.replace(counts((NOVEMBER, 1)))
    failing_df = counts((NOVEMBER, 2)).withColumn(
        "n", raise_error("bad row").cast("long")
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df, [NOVEMBER])
    assert values(table.read()) == [(NOVEMBER, 1)]


def test_batch_log_append_is_idempotent_per_batch_id(spark, counts, out_dir):
    log = BatchLog(spark, out_dir, COUNTS_SCHEMA)
    for batch_id in (0, 1, 1):
        log.append(counts((NOVEMBER, 10 + batch_id)), batch_id)
    assert values(log.read(), "n") == [10, 11]
    assert values(log.before(1, [NOVEMBER]), "n") == [10]


def test_named_batch_merge_is_idempotent_and_cleans_up_staging(spark, counts, out_dir):
    table = MergedTable(spark, out_dir, COUNTS_SCHEMA)
    for name in ("first", "second", "second"):
        table.merge(counts((NOVEMBER, 1)), [NOVEMBER], add_up, once_as=name)
    assert values(table.read()) == [(NOVEMBER, 2)]
    assert list(Path(out_dir, "_staged").iterdir()) == []


def test_interrupted_merge_recovers_missing_partition_from_staging(
    spark, counts, out_dir
):
    table = MergedTable(spark, out_dir, COUNTS_SCHEMA)
    months = [OCTOBER, NOVEMBER]
    batch_df = counts((OCTOBER, 1), (NOVEMBER, 10))
    table.merge(batch_df, months, add_up, once_as="first")
    with stopped_after(MonthlyTable, "replace"):
        table.merge(batch_df, months, add_up, once_as="second")
    # Simulate the worst case: a partition's old files are deleted but the new ones are not in place.
    table.replace(counts(), [NOVEMBER])

    for name in ("second", "third"):
        MergedTable(spark, out_dir, COUNTS_SCHEMA).merge(
            batch_df, months, add_up, once_as=name
        )
    assert values(table.read()) == [(OCTOBER, 3), (NOVEMBER, 30)]
