"""Source tables in a data directory, and the base DataFrames shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import CommissionRule, RosterPolicy
from tenurebook.operators.facts import (
    aggregate_agent_activity,
    deal_facts,
    local_facts,
    with_deal_counts,
)
from tenurebook.operators.roster import AGENT_MONTH_KEY, roster
from tenurebook.sources.tables import declared_schema, read_table


class SalesData:
    """Lazy access to the tables in a data directory.

    If ``months`` is set, rosters and facts are limited to those months, and month-partitioned
    tables are pruned to the matching partitions.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, months: MonthRange | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.months = months
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table, validating it against its declared schema on first use."""
        return self._stored(name).select(*declared_schema(name).names)

    def roster(self, policy: RosterPolicy = RosterPolicy.SALES) -> DataFrame:
        """Return the agents in each monthly snapshot."""
        return roster(self.table("employees"), policy, self.months)

    def local_facts(self) -> DataFrame:
        """Return deal facts from the local feed only, including unclassified deals."""
        return local_facts(self._stored("deals"), self.months)

    def facts(self, rule: CommissionRule) -> DataFrame:
        """Return deal facts from both feeds, including unclassified deals."""
        commissions = self._stored("interregional_commissions")
        return deal_facts(self._stored("deals"), commissions, rule, self.months)

    def activity(self, rule: CommissionRule = CommissionRule.BASE) -> DataFrame:
        """Return one row per agent-month with classified deals, including off-roster agents."""
        return aggregate_agent_activity(self.facts(rule))

    def seats(self, *columns: str) -> DataFrame:
        """Return distinct combinations of month, agent and ``columns`` from the sales roster."""
        return self.roster().select(*AGENT_MONTH_KEY, *columns).distinct()

    def seats_with_deals(self, *columns: str) -> DataFrame:
        """Return ``seats`` with each agent's monthly ``deal_count`` and ``active`` (count > 0)."""
        return with_deal_counts(self.seats(*columns), self.activity())

    def listed_cities(self) -> DataFrame:
        """The distinct names in the city directory, which doesn't grow and so is broadcast."""
        return self.table("cities").select("city_name").distinct().hint("broadcast")

    def _stored(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, self.data_dir, name, self.months
            )
        return self._tables[name]
