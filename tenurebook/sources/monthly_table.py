"""Parquet tables partitioned by month, so that each month can be read or overwritten separately.

These are plain partitioned directories that any engine can read. They assume a single writer.
A partition's old files stay in place until its new ones are complete, but the swap is not atomic:
a concurrent reader may have to retry.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from tenurebook.operators.sieve import bloom_anti_join
from tenurebook.sources.files import ScratchFolder, SharedPath

Month = date | None
Combiner = Callable[[DataFrame], DataFrame]

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_distinct_months(df: DataFrame, column: str = "date_slice") -> set[Month]:
    """Collect the distinct months to the driver. Their cardinality is bounded by the calendar."""
    return {month for (month,) in df.select(column).distinct().collect()}


def in_months(column: str, months: Collection[Month]) -> Column:
    """Return a predicate testing whether ``column`` is in ``months``, which may include null."""
    # PySpark date literals fail on years before 1000, which can occur in mistyped dates.
    literals = ", ".join(sorted(f"DATE '{month}'" for month in months if month))
    predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
    return (predicate | col(column).isNull()) if None in months else predicate


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


class MonthlyTable:
    """A table with a declared schema, partitioned by its month column.

    Files are sorted by ``order``. Clustering rows that share long values greatly improves
    compression, both on disk and in later shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        month_column: str = "date_slice",
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.month_column = month_column
        self.order = order

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the given months, or all by default. The result is empty before the first write."""
        partition_paths = [str(folder) for folder in self.folders(months)]
        if not partition_paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def replace(self, df: DataFrame, months: Collection[Month] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``months``.

        Rerunning repairs an interrupted write, provided that ``df`` doesn't read from this table.
        """
        existing_months = [month for month in self.months() if month in months]
        files_before = {month: self._folder(month).names() for month in existing_months}
        self._overwrite_partitions(df, self.month_column)
        for month, files in files_before.items():
            is_unchanged = files and files == self._folder(month).names()
            if is_unchanged:
                self.clear(month)

    def clear(self, month: Month) -> None:
        """Truncate a month's partition, leaving one empty file that preserves the schema."""
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.month_column)
        empty_df.write.mode("overwrite").parquet(str(self._folder(month)))

    def months(self) -> list[Month]:
        """List the months that have a partition directory."""
        prefix = f"{self.month_column}="
        partitions = [name for name in self.path.names() if name.startswith(prefix)]
        values = [partition.removeprefix(prefix) for partition in partitions]
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def folders(self, months: Collection[Month] | None) -> list[SharedPath]:
        """Return the existing partition paths for some or all months, without listing files."""
        return [
            self._folder(month)
            for month in self.months()
            if months is None or month in months
        ]

    def _folder(self, month: Month) -> SharedPath:
        return self.path / f"{self.month_column}={month or NULL_PARTITION}"

    def _overwrite_partitions(self, df: DataFrame, *partition_columns: str) -> None:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        rebalanced = df.select(*self.schema.names).hint("rebalance", self.month_column)
        if self.order:
            rebalanced = rebalanced.sortWithinPartitions(
                *partition_columns, *self.order
            )
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_columns).parquet(str(self.path))


class BatchLog(MonthlyTable):
    """An append-only monthly table. A retried batch overwrites its own rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self.schema = StructType(list(self.schema)).add("batch_id", "long")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows under ``date_slice=<month>/batch_id=<batch>``."""
        batch_df = df.withColumn("batch_id", lit(batch_id))
        self._overwrite_partitions(batch_df, self.month_column, "batch_id")

    def rewrite_month(self, df: DataFrame, month: Month) -> None:
        """Overwrite a whole month with rows from another table, partitioned by ``batch_id``."""
        month_df = df.select(*self.schema.names).drop(self.month_column)
        writer = month_df.hint("rebalance", "batch_id").write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            "batch_id"
        )
        writer.parquet(str(self._folder(month)))

    def before(self, batch_id: int, months: Collection[Month]) -> DataFrame:
        """Read earlier batches in the given months, excluding any prior attempt of this batch."""
        return self.read(months).filter(col("batch_id") < batch_id)


class MergedTable(MonthlyTable):
    """A monthly table whose new rows are derived from its existing rows.

    The new rows can't be recomputed once the existing ones are partially overwritten. Each change
    is therefore fully staged first, and an interrupted change is recovered from the staged copy.
    """

    def merge(
        self,
        batch: DataFrame,
        months: Collection[Month],
        combine: Combiner = lambda df: df,
        once_as: str | None = None,
        outdated: DataFrame | None = None,
    ) -> None:
        """Rewrite ``months`` by applying ``combine`` to the union of their rows and the batch.

        ``months`` must include every month in the batch. If the merge is not idempotent, as when
        summing counts, pass an idempotency key as ``once_as``. Existing rows whose keys appear in
        ``outdated`` are dropped.
        """
        self.recover()
        if not months or (once_as and self._receipt(once_as).exists()):
            return
        if once_as or self.folders(months):
            existing = self.read(months)
            if outdated is not None:
                existing = bloom_anti_join(existing, outdated, outdated.columns)
            self.rewrite(combine(existing.unionByName(batch)), months, once_as)
        else:
            # An initial load has no existing rows to lose, so it can skip staging.
            self.replace(combine(batch))

    def upsert(self, batch: DataFrame, keys: Sequence[str], combine: Combiner) -> None:
        """Upsert a batch, scanning the keys of all months to find the affected partitions."""
        self.recover()
        key = struct(*keys).alias("key")
        existing = self.read().select(key, self.month_column)
        matched = existing.join(batch.select(key).distinct(), "key", "left_semi")
        affected = batch.select(self.month_column).unionByName(matched.drop("key"))
        self.merge(batch, get_distinct_months(affected, self.month_column), combine)

    def rewrite(
        self, df: DataFrame, months: Collection[Month], name: str | None = None
    ) -> None:
        """Overwrite the months with rows read from this table. Call ``recover`` before reading."""
        manifest = {"name": name or uuid.uuid4().hex, "months": list(months)}
        staged = ScratchFolder(self.path / "_staged")
        df.select(*self.schema.names).write.parquet(str(staged / "rows"))
        (staged / "change.json").write_text(
            json.dumps(manifest, default=date.isoformat)
        )
        (staged / "ready").write_text()
        self._publish(staged)
        staged.discard()

    def recover(self) -> None:
        """Publish any change that was fully staged but not yet published."""
        staging_root = self.path / "_staged"
        for name in staging_root.names():
            if (staging_root / name / "ready").exists():
                self._publish(staging_root / name)

    def _publish(self, staged: SharedPath) -> None:
        manifest = json.loads((staged / "change.json").read_text())
        commit_marker = self._receipt(manifest["name"])
        if not commit_marker.exists():
            months = [
                month and date.fromisoformat(month) for month in manifest["months"]
            ]
            self.replace(
                self.spark.read.schema(self.schema).parquet(str(staged / "rows")),
                months,
            )
            commit_marker.write_text()

    def _receipt(self, name: str) -> SharedPath:
        return self.path / "_published" / name
