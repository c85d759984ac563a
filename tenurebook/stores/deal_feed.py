"""A fact table of both deal feeds, partitioned by month so that reports can prune partitions."""

from pyspark.sql import DataFrame, SparkSession

from tenurebook.dataset import SalesData
from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import CommissionRule
from tenurebook.sources.monthly_table import MonthlyTable
from tenurebook.sources.workspace import new_scratch_path


def unified_deal_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: CommissionRule = CommissionRule.STRICT,
    months: MonthRange | None = None,
) -> DataFrame:
    """Write the facts from both feeds to ``<rule>_facts`` and return that table.

    If ``months`` is given, only those partitions are overwritten. The report operators accept the
    result as their fact table.
    """
    facts = (
        SalesData(spark, data_dir, months).facts(rule).drop("object_class", "loaded_at")
    )
    path = f"{out_dir or new_scratch_path(spark, 'deal-feed')}/{rule}_facts"
    table = MonthlyTable(spark, path, facts.schema)
    table.replace(facts, list(months) if months else table.months())
    return table.read()
