"""Test audit, performance and workforce reports on small inputs with hand-calculated results."""

from datetime import date

import pytest

from tenurebook.catalog import JOBS
from tests.rows import NOVEMBER, OCTOBER, SEPTEMBER, commission, deal, employee, values


def month(month_number):
    return date(2025, month_number, 1)


def roster_rows(agent_id, *months, **overrides):
    return [
        employee(agent_id, month(month_number), **overrides) for month_number in months
    ]


@pytest.fixture
def result(spark, data_with):
    return lambda job_name, **tables: JOBS[job_name](spark, data_with(**tables))


def test_time_to_first_deal(result):
    """Agent 1 is not a new hire. Agent 2 closes a deal in their first month, 3 leaves,
    4 closes a deal later and 5 has no deal yet.
    """
    employees = roster_rows(1, 1, 2) + roster_rows(2, 2) + roster_rows(3, 2, 3)
    employees += roster_rows(4, 2, 4) + roster_rows(5, 3, 4, 5)
    deals = [deal(1, month(2)), deal(2, month(2)), deal(4, month(3)), deal(4, month(4))]
    assert values(result("time_to_first_deal", employees=employees, deals=deals)) == [
        (0, 4, 1, 0, pytest.approx(3 / 4)),
        (1, 3, 0, 1, pytest.approx(3 / 4)),
        (2, 2, 1, 1, pytest.approx(3 / 8)),
    ]


def test_band_headcount_projection(result):
    """One of two new hires moves up a tenure band. One more agent is hired each month."""
    tenures = [
        (1, OCTOBER, 0),
        (1, NOVEMBER, 1),
        (2, OCTOBER, 3),
        (2, NOVEMBER, 4),
        (3, NOVEMBER, 0),
    ]
    employees = [
        employee(agent_id, period, experience_month=n)
        for agent_id, period, n in tenures
    ]
    projection_df = result("band_headcount_projection", employees=employees)
    assert projection_df.count() == 3 * 12
    assert values(
        projection_df.filter("step <= 2"), "date_slice", "experience", "headcount"
    ) == [
        (month(12), "experience_0_3", 2),
        (month(12), "experience_3_6", 1),
        (month(12), "experience_6_plus", 0),
        (date(2026, 1, 1), "experience_0_3", 2),
        (date(2026, 1, 1), "experience_3_6", 1),
        (date(2026, 1, 1), "experience_6_plus", 0),
    ]


def test_management_rollup(result):
    """Agent 1 has two deals and is in two teams. Agent 2 is a new hire with no team manager."""
    employees = [
        employee(1, msd_id=7),
        employee(1, msd_id=8),
        employee(2, msd_id=None, experience_month=3),
    ]
    rollup_df = result(
        "management_rollup", employees=employees, deals=[deal(1), deal(1)]
    )
    assert values(rollup_df.drop("date_slice")) == [
        ("company", None, None, None, 2, 1, 1, 2, 0.5),
        ("hrm", 901, None, None, 2, 1, 1, 2, 0.5),
        ("hsd", 901, 902, None, 2, 1, 1, 2, 0.5),
        ("msd", 901, 902, None, 1, 1, 0, 0, 0),
        ("msd", 901, 902, 7, 1, 0, 1, 2, 1),
        ("msd", 901, 902, 8, 1, 0, 1, 2, 1),
    ]


def test_property_class_mix(result):
    """Agent 1 has two roster rows and counts under the longer tenure. Agent 2 has null tenure."""
    employees = [
        employee(1, experience_month=2),
        employee(1),
        employee(2, experience_month=None),
    ]
    deals = [deal(1), deal(1), deal(1, object_class="Загородная"), deal(2), deal(3)]
    mix_df = result("property_class_mix", employees=employees, deals=deals)
    expected = [
        ("all", "all", 4, 2, 1),
        ("all", "country_house", 1, 1, 1 / 4),
        ("all", "secondary_apartment", 3, 2, 3 / 4),
        ("experience_6_plus", "all", 3, 1, 1),
        ("experience_6_plus", "country_house", 1, 1, 1 / 3),
        ("experience_6_plus", "secondary_apartment", 2, 1, 2 / 3),
        ("unknown", "all", 1, 1, 1),
        ("unknown", "secondary_apartment", 1, 1, 1),
    ]
    assert values(mix_df) == [
        (period, *row) for period in (None, NOVEMBER) for row in expected
    ]


def test_roster_movements(result):
    """Agent 1 stays, 2 transfers to Birch, 3 leaves and 4 is hired with a null city."""
    employees = (
        roster_rows(1, 10, 11)
        + roster_rows(2, 10)
        + roster_rows(2, 11, city_name="Birch")
    )
    employees += roster_rows(3, 10, 10) + roster_rows(4, 11, city_name=None)
    assert values(result("roster_movements", employees=employees)) == [
        (NOVEMBER, None, 0, 1, 0, 0, 0, 1),
        (NOVEMBER, "Alder", 3, 0, 0, 1, 1, 1),
        (NOVEMBER, "Birch", 0, 0, 1, 0, 0, 1),
    ]


def test_agent_idle_spells(result):
    """Agent 1 closes a deal in April, 2 is missing from the April roster, and 3 closes deals
    often enough to have no idle period.
    """
    employees = (
        roster_rows(1, *range(1, 8))
        + roster_rows(2, 1, 2, 3, 5, 6)
        + roster_rows(3, *range(1, 8))
    )
    deals = [deal(1, month(4)), deal(2, month(4)), deal(3, month(3)), deal(3, month(6))]
    assert values(result("agent_idle_spells", employees=employees, deals=deals)) == [
        (1, month(1), month(3), 3, "deal"),
        (1, month(5), month(7), 3, "open"),
        (2, month(1), month(3), 3, "left"),
    ]


def test_unmatched_deals(result):
    """Agent 1 is on the roster, 2 left after September, 3 changed roles and 4 is in no snapshot."""
    employees = (
        roster_rows(1, 11) + roster_rows(2, 8, 9) + roster_rows(2, 9, city_name="Abele")
    )
    employees += roster_rows(3, 11, employee_work_type="Юрист") + roster_rows(3, 12)
    deals = [deal(agent_id) for agent_id in (None, 1, 2, 2, 3)] + [
        deal(4, object_class="Гараж")
    ]
    unmatched_df = result(
        "unmatched_deals",
        employees=employees,
        deals=deals,
        interregional_commissions=[commission(4)],
    )
    assert values(unmatched_df.drop("deal_id", "date_slice")) == [
        ("interregional", 4, "unknown_agent", None, None),
        ("local", None, "no_agent", None, None),
        *[("local", 2, "not_in_snapshot", SEPTEMBER, "Abele")] * 2,
        ("local", 3, "filtered_out", None, None),
    ]
