"""Data quality validation of the feeds before reporting."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit, to_date, when

from tenurebook.dataset import SalesData
from tenurebook.functions import labels
from tenurebook.functions.months import month_of
from tenurebook.functions.text import isin_ignore_case
from tenurebook.operators.joins import lookup_join
from tenurebook.session import run_concurrently
from tenurebook.sources.quarantine import OK, write_validated_rows
from tenurebook.sources.workspace import materialize, new_scratch_path

FEED_DATES = {
    "deals": "date_deal_findep",
    "interregional_commissions": "date_close_month",
    "deposits": "date_deposit",
}
MAX_AGE_DAYS = 366


def feed_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each feed and write its accepted and quarantined rows under ``checked_<feed>``.

    Returns the number of rows written per feed, load month and verdict.
    """
    data = SalesData(spark, data_dir)
    folder = out_dir or new_scratch_path(spark, "validation")
    feeds = {name: data.table(name) for name in FEED_DATES}
    cities = data.listed_cities()
    known_ids = (
        data.table("employees")
        .select(col("employee_id").alias("rieltor_id"))
        .distinct()
    )
    known_ids = materialize(known_ids)

    def validate_and_write(name: str) -> DataFrame:
        validated = validate_feed(feeds[name], FEED_DATES[name], known_ids, cities)
        written = write_validated_rows(validated, folder, f"checked_{name}")
        keys = [
            lit(name).alias("feed"),
            month_of("loaded_at").alias("load_month"),
            "verdict",
        ]
        return written.groupBy(keys).agg(count("*").alias("row_count"))

    counts = run_concurrently(
        spark, {name: partial(validate_and_write, name) for name in feeds}
    )
    return reduce(DataFrame.unionByName, counts.values())


def validate_feed(
    feed: DataFrame, date_column: str, known_ids: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column holding each row's first failed check, or ``ok``.

    ``known_ids`` and ``cities`` hold the distinct valid values of ``rieltor_id`` and ``city_name``.
    """
    # Join only distinct ids to all employees, then full rows to the unknown ids (usually few).
    agent_ids = feed.select("rieltor_id").distinct()
    unknown_ids = materialize(
        agent_ids.join(known_ids.hint("merge"), "rieltor_id", "left_anti")
    )
    match_flag = lit(True)
    joined = lookup_join(
        feed, unknown_ids.withColumn("stranger", match_flag), ["rieltor_id"], "left"
    )
    joined = joined.join(
        cities.withColumn("known_city", match_flag), "city_name", "left"
    )
    age_days = datediff(to_date("loaded_at"), to_date(date_column))
    validation_status = (
        when(col("rieltor_id").isNull(), "no_agent")
        .when(age_days.isNull(), "no_date")
        .when(age_days < 0, "future_date")
        .when(age_days > MAX_AGE_DAYS, "stale_date")
        .when(col("stranger").isNotNull(), "unknown_agent")
        .when(col("known_city").isNull(), "unknown_city")
        .when(isin_ignore_case("employee_group_0", labels.NO, labels.YES), OK)
        .otherwise("bad_group")
    )
    return joined.select(*feed.columns, validation_status.alias("verdict"))
