"""Scratch space on shared storage for intermediate tables and outputs with no explicit path."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tenurebook.sources.files import ScratchFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_intermediate_folders: list[ScratchFolder] = []


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenurebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to the Parquet table ``<folder>/<name>`` and read it back.

    Any existing version of the table is overwritten; the rest of ``folder`` is untouched.
    """
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    folder = _create_scratch_folder(rows.sparkSession)
    _intermediate_folders.append(folder)
    return save_table(rows, str(folder), "rows")


def discard_intermediates() -> None:
    """Delete the tables this process materialized. Call once no dependent result is needed."""
    while _intermediate_folders:
        _intermediate_folders.pop().discard()


class ScratchTables(AbstractContextManager):
    """Materialized tables that are deleted on release or when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in shared scratch space and read them back."""
        folder = _create_scratch_folder(rows.sparkSession)
        try:
            table = save_table(rows, str(folder), "rows")
        except BaseException:
            folder.discard()
            raise
        self._folders[table] = folder
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by ``write``."""
        self._folders.pop(table).discard()

    def __exit__(self, *_exc_info: object) -> None:
        for table in list(self._folders):
            self.release(table)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the ``with`` block exits, for jobs that do so on every batch."""
    with ScratchTables() as scratch:
        yield scratch.write(rows)


def _create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(SharedPath(spark, get_shared_root(spark)))
