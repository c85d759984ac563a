"""Run a stream in micro-batches until all available data is processed."""

import json
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tenurebook.sources.files import SharedPath
from tenurebook.sources.footers import SourceError
from tenurebook.sources.tables import validate_source_files


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
) -> None:
    """Call ``process_batch(batch, batch_id)`` for each new micro-batch since the last run.

    The checkpoint is stored in ``<out_dir>/checkpoints/<name>``, alongside the output tables. On
    restart, an unfinished batch is replayed with the same ID and rows, so ``process_batch`` must be
    idempotent. A batch is rejected if any of its files fails validation against its source table.
    """
    checkpoint = f"{out_dir}/checkpoints/{name}"
    validation_errors: list[SourceError] = []

    def validate_and_process(batch: DataFrame, batch_id: int) -> None:
        try:
            _validate_new_files(stream.sparkSession, checkpoint)
        except SourceError as error:
            validation_errors.append(error)
            raise
        process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(validate_and_process).trigger(
        availableNow=True
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if validation_errors:
            raise validation_errors[0] from None
        raise
    finally:
        query.stop()


def _validate_new_files(spark: SparkSession, checkpoint: str) -> None:
    """Validate the files that each source has picked up since the last call.

    A micro-batch doesn't expose its input files, so they are read from the checkpoint. Each source
    has numbered metadata logs containing a version line followed by one JSON line per file.
    Compacted logs repeat the entries of earlier logs.
    """
    sources_dir, progress_dir = (
        SharedPath(spark, checkpoint) / part for part in ("sources", "checked")
    )
    for source in sources_dir.names():
        progress_file = progress_dir / source
        last_validated_id = int(
            (progress_file.exists() and progress_file.read_text()) or -1
        )
        batch_ids = {
            log: log.removesuffix(".compact") for log in (sources_dir / source).names()
        }
        new_logs = [
            log
            for log, batch_id in batch_ids.items()
            if batch_id.isdigit() and int(batch_id) > last_validated_id
        ]
        lines = [
            line
            for log in new_logs
            for line in (sources_dir / source / log).read_text().split("\n")[1:]
        ]
        entries = [
            entry
            for entry in map(json.loads, lines)
            if entry["batchId"] > last_validated_id
        ]
        if entries:
            validate_source_files(spark, sorted({entry["path"] for entry in entries}))
            progress_file.write_text(str(max(entry["batchId"] for entry in entries)))
