"""Test that jobs quarantine invalid rows without dropping or modifying any."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tenurebook.plans.feeds.validation import FEED_DATES, feed_validation
from tenurebook.plans.migration.archive import extract_archive_load
from tenurebook.plans.migration.legacy import (
    legacy_deals_migration,
    legacy_deposits_migration,
)
from tenurebook.sources.tables import read_table
from tests.comparing import assert_same_table
from tests.rows import deal, employee, values


@pytest.mark.parametrize(
    ("kind", "migrate"),
    [("deals", legacy_deals_migration), ("deposits", legacy_deposits_migration)],
)
def test_migrated_and_quarantined_counts_sum_to_source(
    spark, awkward_dir, out_dir, kind, migrate
):
    source_rows = Counter(read_table(spark, awkward_dir, f"legacy_{kind}").collect())
    migrate(spark, awkward_dir, out_dir)
    migrated_df = migrate(spark, awkward_dir, out_dir)
    quarantined_rows = Counter(
        spark.read.parquet(f"{out_dir}/quarantined_{kind}").collect()
    )
    assert Counter() < quarantined_rows < source_rows
    assert migrated_df.count() + quarantined_rows.total() == source_rows.total()


def test_union_of_accepted_and_quarantined_rows_matches_source_feed(
    spark, awkward_dir, out_dir
):
    feed_validation(spark, awkward_dir, out_dir)
    for feed in FEED_DATES:
        accepted_df = spark.read.parquet(
            f"{out_dir}/checked_{feed}/status=accepted/verdict=ok"
        )
        quarantined_df = spark.read.parquet(
            f"{out_dir}/checked_{feed}/status=quarantined"
        )
        assert "ok" not in values(quarantined_df, "verdict")
        combined_df = accepted_df.unionByName(quarantined_df.drop("verdict"))
        assert_same_table(combined_df, read_table(spark, awkward_dir, feed).toArrow())


def test_accepted_rows_are_written_without_partition_by(
    spark, data_with, out_dir, monkeypatch
):
    partitioned_row_counts = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partitioned_row_counts.append(writer._df.count())
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    cities = [{"city_id": 1, "city_name": "Alder"}]
    data_dir = data_with(
        employees=[employee(1)], cities=cities, deals=[deal(1)] * 50 + [deal(2)]
    )
    counts = values(feed_validation(spark, data_dir, out_dir), "verdict", "row_count")
    assert counts == [("ok", 50), ("unknown_agent", 1)]
    assert sum(partitioned_row_counts) == 1
    rerun_df = feed_validation(spark, data_with(deals=[deal(None)]), out_dir)
    assert values(rerun_df, "verdict", "row_count") == [("no_agent", 1)]


def test_quarantined_archive_lines_preserve_raw_text(spark, awkward_dir, out_dir):
    lines_df = extract_archive_load(spark, awkward_dir, out_dir)
    accepted_df = spark.read.parquet(f"{out_dir}/extract_archive/status=accepted")
    quarantined_df = spark.read.parquet(f"{out_dir}/extract_archive/status=quarantined")
    assert accepted_df.count() + quarantined_df.count() == lines_df.count()
    expected_verdicts = {"bad_header", "bad_shape", "bad_number", "bad_date", "bad_sum"}
    assert set(values(quarantined_df, "verdict")) == expected_verdicts
    raw_columns = ("file_id", "line_no", "line_text")
    source_df = read_table(spark, awkward_dir, "extract_lines")
    assert set(values(quarantined_df, *raw_columns)) < set(
        values(source_df, *raw_columns)
    )
