"""Weighted aggregates for pre-aggregated rows that carry a count."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_if(weight_col: str, condition: Column) -> Column:
    """Sum ``weight_col`` over rows matching the condition, returning 0 if none match."""
    return F.sum(when(condition, col(weight_col)).otherwise(0))
