"""Match source city names to the city lookup table, so spelling variants report as one city."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tenurebook.dataset import SalesData
from tenurebook.functions.text import clean_city_name
from tenurebook.operators.edit_distance import fuzzy_join
from tenurebook.operators.joins import lookup_join
from tenurebook.sources.workspace import materialize

TABLES_WITH_CITIES = ("employees", "deals", "interregional_commissions", "deposits")


def city_name_matching(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return each distinct spelling with its row count and best match in the ``cities`` table.

    ``match_kind`` is ``exact``, ``cleaned`` (equal after normalizing both), ``near`` (within
    ``max_edits`` after normalizing) or ``none``. Ties are broken by the smallest city id.
    """
    data = SalesData(spark, data_dir)
    source_dfs = [
        data.table(name).select("city_name").dropna() for name in TABLES_WITH_CITIES
    ]
    name_counts = reduce(DataFrame.unionByName, source_dfs).groupBy("city_name").count()
    spellings = materialize(
        name_counts.withColumn("text", clean_city_name(col("city_name")))
    )

    cities = data.table("cities")
    exact_lookup = cities.groupBy("city_name").agg(F.min("city_id").alias("exact_id"))
    normalized_cities = cities.select(
        "city_id", clean_city_name(col("city_name")).alias("name")
    )
    best_matches = (
        fuzzy_join(spellings.select("text").distinct(), normalized_cities, max_edits)
        .groupBy("text")
        .agg(F.min(struct("distance", "city_id")).alias("closest"))
    )

    is_exact = col("exact_id").isNotNull()
    distance = col("closest.distance")
    kind = (
        when(is_exact, "exact")
        .when(distance == 0, "cleaned")
        .when(distance > 0, "near")
    )
    return (
        lookup_join(spellings, exact_lookup, ["city_name"], "left")
        .join(best_matches, "text", "left")
        .select(
            "city_name",
            col("count").alias("row_count"),
            kind.otherwise("none").alias("match_kind"),
            coalesce("exact_id", "closest.city_id").alias("city_id"),
            distance.alias("distance"),
        )
    )
