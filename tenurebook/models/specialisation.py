"""Cluster agents by their share of deals in each property class."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
)

from tenurebook.dataset import SalesData
from tenurebook.functions.property_class import CLASS_FLAGS
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.facts import filter_classified
from tenurebook.sources.workspace import materialize

SHARE_COLUMNS = tuple(f"{flag}_share" for flag in CLASS_FLAGS)
# Once no centroid moves further than this, reassigning an agent can reduce its distance by at most
# twice this value.
CONVERGENCE_TOLERANCE = 0.005

Centroids = dict[int, list[float]]


def agent_specialisation_clusters(
    spark: SparkSession, data_dir: str, min_deals: int = 10
) -> DataFrame:
    """Return class shares and a cluster for agents with at least ``min_deals`` classified deals.

    Runs k-means with five clusters, initialised from each agent's dominant class. This makes the
    result deterministic and never worse than grouping by dominant class. MLlib's k-means doesn't
    support this initialisation.
    """
    facts = filter_classified(SalesData(spark, data_dir).facts(CommissionRule.BASE))
    shares = [
        (count_if(flag) / count("*")).alias(f"{flag}_share") for flag in CLASS_FLAGS
    ]
    agents = materialize(
        facts.filter(col("rieltor_id").isNotNull())
        .groupBy("rieltor_id")
        .agg(count("*").alias("deal_count"), *shares)
        .filter(col("deal_count") >= min_deals)
    )

    cluster = _argmin(
        {key: -col(share) for key, share in enumerate(sorted(SHARE_COLUMNS))}
    )
    centroids = _compute_centroids(agents, cluster)
    converged = not centroids
    while not converged:
        cluster = _argmin(
            {key: _squared_distance(centroid) for key, centroid in centroids.items()}
        )
        previous, centroids = centroids, _compute_centroids(agents, cluster)
        converged = all(
            math.dist(previous[key], centroids[key]) <= CONVERGENCE_TOLERANCE
            for key in centroids
        )
    return agents.withColumn("cluster", cluster)


def _compute_centroids(agents: DataFrame, cluster: Column) -> Centroids:
    """Collect the mean shares of each non-empty cluster to the driver (at most five rows)."""
    means = agents.groupBy(cluster.alias("cluster")).agg(
        array(*map(avg, SHARE_COLUMNS))
    )
    return dict(means.collect())


def _squared_distance(centroid: list[float]) -> Column:
    diffs = (
        col(share) - value for share, value in zip(SHARE_COLUMNS, centroid, strict=True)
    )
    return sum(diff * diff for diff in diffs)


def _argmin(costs: dict[int, Column]) -> Column:
    """Return the key with the lowest cost, breaking ties by the smaller key."""
    candidates = [
        struct(cost.alias("cost"), lit(key).alias("number"))
        for key, cost in costs.items()
    ]
    return array_min(array(*candidates))["number"]
