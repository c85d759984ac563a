"""Run this package's NumPy code in Spark tasks, on text batches of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tenurebook.llm.arrays import sizes_to_offsets, run_starts
from tenurebook.sources.files import SharedPath
from tenurebook.sources.workspace import new_scratch_path

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 10

# Parameter ids for glibc's mallopt().
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    zip_path = SharedPath(spark, f"{new_scratch_path(spark, package)}.zip")
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def keep_freed_memory() -> None:
    """Configure this worker's allocator to retain up to 192 MB of freed memory, if supported.

    Otherwise each temporary array is allocated from the OS page by page. On a virtual machine,
    those page faults can cost more than the computation itself.
    """
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(M_MMAP_THRESHOLD, 32 << 20)
        mallopt(M_TRIM_THRESHOLD, 192 << 20)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``slice_bytes`` bytes of text, never splitting a text."""
    keep_freed_memory()
    lengths = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes // SLICE_ROWS
    )
    starts = run_starts(sizes_to_offsets(lengths)[:-1] // slice_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded Arrow batches of a DataFrame with a ``text`` column."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in iter_text_slices(batch["text"], slice_bytes)
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(map_slices, schema)
