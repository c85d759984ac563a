"""Write validated rows, quarantining the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

OK = "ok"


def write_validated_rows(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write rows partitioned by their ``verdict`` column, then read back and return all of them.

    Valid rows go to ``<name>/status=accepted/verdict=ok``, which reads as a table without the
    verdict column. Invalid rows go under ``<name>/status=quarantined``, which includes it.

    A task that writes multiple partitions sorts all its rows first. Valid rows are therefore
    written directly, and a second pass rebalances the invalid rows into tasks of bounded size.
    """
    path = f"{out_dir}/{name}"
    is_valid = col("verdict").eqNullSafe(OK)
    accepted = df.filter(is_valid).drop("verdict")
    accepted.write.mode("overwrite").parquet(f"{path}/status=accepted/verdict={OK}")
    quarantined = df.filter(~is_valid).hint("rebalance", *df.columns)
    writer = quarantined.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict").parquet(f"{path}/status=quarantined")
    schema = df.withColumn("status", lit("")).schema
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)
