"""Archive streamed facts so they can be reprocessed against late-arriving roster snapshots."""

import json
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tenurebook.operators.reports import POSITION_COLUMNS
from tenurebook.operators.roster import RECORDED_TENURE
from tenurebook.session import run_concurrently
from tenurebook.sources.monthly_table import (
    BatchLog,
    Month,
    in_months,
    get_distinct_months,
)
from tenurebook.sources.workspace import temporary_table


class FactArchive:
    """Store a live table's source facts, with monthly roster checksums for change detection."""

    def __init__(self, agents: DataFrame, path: str, schema: StructType) -> None:
        self._agents = agents
        self._facts = BatchLog(agents.sparkSession, path, schema)
        self._checksums = self._facts.path / "_rosters.json"

    def add(
        self,
        batch: DataFrame,
        batch_id: int,
        apply_batch: Callable[[DataFrame, DataFrame, set[Month]], None],
    ) -> None:
        """Compute a batch once, archive it and call ``apply_batch`` with its months' roster."""
        with temporary_table(batch) as facts:
            months = get_distinct_months(facts)
            agents = self._agents.filter(in_months("date_slice", months))
            archive_batch = partial(self._facts.append, facts, batch_id)
            jobs = {
                "keep": archive_batch,
                "apply": partial(apply_batch, facts, agents, months),
            }
            run_concurrently(self._agents.sparkSession, jobs)

    def rebuild_changed_months(
        self, rebuild: Callable[[date, DataFrame, DataFrame], None]
    ) -> None:
        """Call ``rebuild(month, facts, roster)`` for each month whose roster has changed.

        Checksums are written last, so the next run retries an interrupted rebuild.
        """
        row_hash = xxhash64(*POSITION_COLUMNS, "date_employment", RECORDED_TENURE).cast(
            "decimal(20)"
        )
        hash_sums = self._agents.groupBy("date_slice").agg(F.sum(row_hash)).collect()
        current = {str(month): str(checksum) for month, checksum in hash_sums}
        previous = json.loads(
            (self._checksums.exists() and self._checksums.read_text()) or "{}"
        )
        for month in self._facts.months():
            if current.get(str(month)) != previous.get(str(month)):
                agents = self._agents.filter(in_months("date_slice", [month]))
                rebuild(month, self._facts.read([month]), agents)
        self._checksums.write_text(json.dumps(current))
