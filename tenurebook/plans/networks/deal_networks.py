"""Agent collaboration networks and city rankings by interregional referrals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tenurebook.dataset import SalesData
from tenurebook.functions.rules import CommissionRule
from tenurebook.operators.components import connected_components
from tenurebook.operators.facts import interregional_facts
from tenurebook.operators.joins import lookup_join
from tenurebook.operators.partners import count_partners, get_shared_deal_agents
from tenurebook.operators.reports import aggregate_city_flows
from tenurebook.operators.roster import AGENT_MONTH_KEY
from tenurebook.sources.workspace import materialize

DAMPING = 0.85
# The city directory doesn't grow with deal volume. The adjacency matrix is 32 MB at this limit.
MAX_CITIES = 2000


def co_deal_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly network and direct partner count of each agent who shares a local deal.

    A network is a connected component of that month's shared-deal graph, identified by its
    smallest agent id.
    """
    deal_agents = materialize(
        get_shared_deal_agents(SalesData(spark, data_dir).local_facts())
    )
    # An edge from each agent to the deal's first agent yields the same components as all pairs.
    edges = deal_agents.withColumnsRenamed({"first_agent": "a", "rieltor_id": "b"})
    components = connected_components(edges, ["date_slice"]).toDF(
        *AGENT_MONTH_KEY, "network_id"
    )
    network_keys = ["date_slice", "network_id"]
    sizes = components.groupBy(*network_keys).agg(count("*").alias("network_size"))
    return lookup_join(components, sizes, network_keys).join(
        count_partners(deal_agents), AGENT_MONTH_KEY
    )


def city_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listed cities by PageRank over interregional deals, from home city to deal city.

    Spark aggregates deal counts for each pair of listed cities, and the scores are solved from that
    matrix on the driver. Raises ``ValueError`` if the directory has more than ``MAX_CITIES`` names.
    """
    data = SalesData(spark, data_dir)
    cities = data.listed_cities()
    if cities.count() > MAX_CITIES:
        raise ValueError(f"the city directory has more than {MAX_CITIES} names")
    facts = interregional_facts(
        data.table("interregional_commissions"), CommissionRule.STRICT
    )
    flows = aggregate_city_flows(facts, data.roster()).drop("agent_count")
    for city_column in ("home_city", "deal_city"):
        flows = flows.join(cities.toDF(city_column), city_column, "left_semi")
    return spark.createDataFrame(_rank_cities(flows.toArrow()))


def _rank_cities(flows: pa.Table) -> pa.Table:
    """Solve weighted PageRank, distributing teleportation and dangling-node mass uniformly."""
    endpoints = [
        flows[column].combine_chunks() for column in ("home_city", "deal_city")
    ]
    cities = pa.concat_arrays(endpoints).dictionary_encode()
    num_cities = len(cities.dictionary)
    adjacency = np.zeros((num_cities, num_cities), np.int64)
    adjacency[*np.split(cities.indices.to_numpy(), 2)] = flows["deal_count"].to_numpy()
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.linalg.solve(
        np.eye(num_cities) - DAMPING * weights.T / weights.sum(axis=1),
        np.ones(num_cities),
    )
    return pa.table(
        {
            "city_name": cities.dictionary,
            "score": scores / scores.sum(),
            "deals_in": adjacency.sum(axis=0),
            "deals_out": adjacency.sum(axis=1),
        }
    )
