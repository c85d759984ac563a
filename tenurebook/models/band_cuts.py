"""Fit the two optimal cut points between tenure bands."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tenurebook.dataset import SalesData
from tenurebook.operators.facts import with_deal_counts
from tenurebook.operators.roster import unpivot_tenure


def tenure_band_cut_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three bands per tenure measure that best separate active from inactive agent-months.

    The bands minimise the squared error around each band's activity rate.
    """
    data = SalesData(spark, data_dir)
    agent_months = with_deal_counts(unpivot_tenure(data.roster()), data.activity())
    totals = agent_months.groupBy("measure", "tenure").agg(
        count("*").alias("cases"), count_if("active").alias("hits")
    )
    return (
        with_optimal_bands(totals)
        .groupBy("measure", "band_no")
        .agg(
            F.min("tenure").alias("min_tenure"),
            F.max("tenure").alias("max_tenure"),
            F.sum("cases").alias("case_count"),
            (F.sum("hits") / F.sum("cases")).alias("active_share"),
        )
    )


def with_optimal_bands(totals: DataFrame) -> DataFrame:
    """Add ``band_no`` to the ``cases`` and ``hits`` totals per ``measure`` and ``tenure``.

    The search is exact and runs only on these aggregates, a few hundred rows regardless of data
    volume. Ties are broken by the lower cut points. Measures with fewer than three distinct tenures
    are dropped.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("tenure")
        n_rows = table.num_rows
        if n_rows < 3:
            return table.slice(0, 0).append_column("band_no", pa.array([], pa.int32()))
        cum_cases, cum_hits = (
            np.append(0, np.cumsum(table[name])) for name in ("cases", "hits")
        )
        # A cut inside a run of equal rates is never better than one at either end of the run.
        change_points = 1 + np.flatnonzero(
            np.diff(np.diff(cum_hits) / np.diff(cum_cases))
        )

        # Squared error is total hits minus the sum of hits^2 / cases over bands; maximise that sum.
        def gain(lower_cut, upper_cut, band_score):
            bands = ((0, lower_cut), (lower_cut, upper_cut), (upper_cut, n_rows))
            return sum(
                band_score(cum_hits[b] - cum_hits[a], cum_cases[b] - cum_cases[a])
                for a, b in bands
            )

        def find_best_split(lower_cut: int) -> tuple[Fraction, int, int]:
            upper_cuts = np.append(
                change_points[change_points > lower_cut], [lower_cut + 1, n_rows - 1]
            )
            # Prefilter with floats, then compare exact fractions so rounding can't affect ties.
            approx_gains = gain(
                lower_cut, upper_cuts, lambda hits, cases: hits / cases * hits
            )
            return min(
                (
                    -gain(
                        lower_cut,
                        upper_cut,
                        lambda hits, cases: Fraction(int(hits) ** 2, int(cases)),
                    ),
                    lower_cut,
                    upper_cut,
                )
                for upper_cut in upper_cuts[
                    approx_gains >= approx_gains.max() * (1 - 1e-12)
                ]
            )

        _, *cuts = min(map(find_best_split, range(1, n_rows - 1)))
        band_numbers = np.searchsorted(cuts, np.arange(n_rows), side="right") + 1
        return table.append_column("band_no", pa.array(band_numbers, pa.int32()))

    schema = "measure string, tenure int, cases bigint, hits bigint, band_no int"
    return totals.groupBy("measure").applyInArrow(fit, schema)
