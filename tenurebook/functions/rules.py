"""Predicates that select the employees, deals, commission lines and deposits to report.

They follow SQL three-valued logic: a null input can yield null, which a filter treats as false.
They are written as SQL so that the jobs and the routines stored in a catalog can share them.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tenurebook.functions import labels
from tenurebook.functions.text import isin_ignore_case_sql, to_sql_literals

# A deal that closes more than this many days after a deposit is not attributed to it.
DEPOSIT_VALID_DAYS = 90


class RosterPolicy(StrEnum):
    """Policy for selecting agents from a monthly employee snapshot.

    ``SALES`` ignores work status, because statuses go stale and people close deals while on sick
    leave. ``STRICT`` keeps only working agents who are not excluded from results.
    """

    SALES = "sales"
    STRICT = "strict"


class CommissionRule(StrEnum):
    """Rule for counting interregional commission lines as deals. Each narrows the previous one.

    ``BASE`` ignores deal status. ``PATTERN`` keeps closed deals with any commission type.
    ``STRICT`` keeps closed deals whose ticket and revenue types are on an allowlist.
    """

    BASE = "base"
    PATTERN = "pattern"
    STRICT = "strict"


SNAPSHOT_ROW_SQL = "dayofmonth(period) = 1"
INCLUDED_IN_RESULTS_SQL = isin_ignore_case_sql("employee_group_0", labels.NO)
LOCAL_FACT_SQL = f"""
    date_deal_findep IS NOT NULL AND {INCLUDED_IN_RESULTS_SQL}
    AND {isin_ignore_case_sql("deal_type_sell_buyer", *labels.DEAL_SIDES)}
"""

_AGENT_POSITION_SQL = f"""
    {SNAPSHOT_ROW_SQL} AND employee_status_priority
    AND employee_type = {to_sql_literals(labels.AGENT_JOB_FAMILY)}
    AND employee_work_type = {to_sql_literals(labels.AGENT_ROLE)}
"""
ROSTER_SQL = {
    RosterPolicy.SALES: f"""
        {_AGENT_POSITION_SQL} AND department_name IN ({to_sql_literals(*labels.SALES_ROSTER_DEPARTMENTS)})
    """,
    RosterPolicy.STRICT: f"""
        {_AGENT_POSITION_SQL} AND department_name IN ({to_sql_literals(*labels.STRICT_ROSTER_DEPARTMENTS)})
        AND employee_work_status IN ({to_sql_literals(*labels.WORKING_STATUSES)})
        AND NOT employee_group_0
    """,
}

_BOOKED_LINE_SQL = f"date_close_month IS NOT NULL AND {INCLUDED_IN_RESULTS_SQL}"
_CLOSED_IN_SYSTEM_0_SQL = f"""
    kosmos = 0 AND deal_status = {to_sql_literals(labels.SYSTEM_0_CLOSED)}
    AND deal_sub_type != {to_sql_literals(labels.SYSTEM_0_GENERAL_SUB_TYPE)}
"""
_DEAL_IN_SYSTEM_1_SQL = f"""
    kosmos = 1 AND deal_status = {to_sql_literals(labels.SYSTEM_1_CLOSED)}
    AND revenue_type = {to_sql_literals(labels.SYSTEM_1_REVENUE)}
    AND {isin_ignore_case_sql("mortgage_ticket_type", *labels.DEAL_SIDES)}
"""
INTERREGIONAL_FACT_SQL = {
    CommissionRule.BASE: _BOOKED_LINE_SQL,
    CommissionRule.PATTERN: f"""
        {_BOOKED_LINE_SQL} AND (({_DEAL_IN_SYSTEM_1_SQL}) OR (
            {_CLOSED_IN_SYSTEM_0_SQL}
            AND lower(mortgage_ticket_type) != {to_sql_literals(labels.SYSTEM_0_GENERAL_TICKET)}
            AND startswith(lower(revenue_type), {to_sql_literals(labels.SYSTEM_0_REVENUE_PREFIX)})
        ))
    """,
    CommissionRule.STRICT: f"""
        {_BOOKED_LINE_SQL} AND (({_DEAL_IN_SYSTEM_1_SQL}) OR (
            {_CLOSED_IN_SYSTEM_0_SQL}
            AND mortgage_ticket_type IN ({to_sql_literals(*labels.SYSTEM_0_TICKETS)})
            AND revenue_type IN ({to_sql_literals(*labels.SYSTEM_0_REVENUES)})
        ))
    """,
}


def is_snapshot_row() -> Column:
    """Check whether an ``employees`` row belongs to a monthly snapshot."""
    return expr(SNAPSHOT_ROW_SQL)


def is_on_roster(policy: RosterPolicy = RosterPolicy.SALES) -> Column:
    """Check whether an ``employees`` row is an agent's primary position under the policy."""
    return expr(ROSTER_SQL[RosterPolicy(policy)])


def is_included_in_results() -> Column:
    """Check whether a feed row explicitly marks its agent as not excluded from results."""
    return expr(INCLUDED_IN_RESULTS_SQL)


def is_local_fact() -> Column:
    """Check whether a ``deals`` row is a booked purchase or sale."""
    return expr(LOCAL_FACT_SQL)


def is_interregional_fact(rule: CommissionRule) -> Column:
    """Check whether a commission line counts as a deal under the rule."""
    return expr(INTERREGIONAL_FACT_SQL[CommissionRule(rule)])


def is_counted_deposit() -> Column:
    """Check whether a ``deposits`` row is reportable, regardless of the deposit's outcome."""
    return col("date_deposit").isNotNull() & is_included_in_results()
