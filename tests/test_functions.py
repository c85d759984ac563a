"""Boundary tests for the business rules. Names and corrupted text are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from tenurebook.functions.months import (
    MonthRange,
    is_late,
    reporting_month,
    reporting_month_of,
)
from tenurebook.functions.parsing import (
    parse_csv_fields,
    parse_legacy_date,
    parse_legacy_boolean,
)
from tenurebook.functions.property_class import class_flags
from tenurebook.functions.rules import (
    CommissionRule,
    RosterPolicy,
    is_interregional_fact,
    is_local_fact,
    is_on_roster,
)
from tenurebook.functions.tenure import computed_tenure, tenure_band
from tenurebook.functions.text import clean_city_name, clean_person_name
from tests.rows import DECEMBER, NOVEMBER, arrow_table, commission, deal, employee


@pytest.fixture
def assert_maps(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key to its value."""

    def assert_mapping(expression, expected):
        df = spark.range(1).select(explode(lit(list(expected))).alias("x"))
        df = df.withColumn("november", lit(NOVEMBER))
        assert dict(df.select("x", expression).collect()) == expected

    return assert_mapping


@pytest.fixture
def passes(spark):
    """Return a helper that checks whether a single source row satisfies a predicate."""
    return lambda table, row, predicate: (
        not spark.createDataFrame(arrow_table(table, [row])).filter(predicate).isEmpty()
    )


def test_reporting_month_rolls_over_on_day_four(assert_maps):
    expected = {
        date(2026, 1, 1): DECEMBER,
        date(2026, 1, 3): DECEMBER,
        date(2026, 1, 4): date(2026, 1, 1),
        date(2025, 12, 31): DECEMBER,
        date(2024, 3, 3): date(2024, 2, 1),
    }
    assert {day: reporting_month(day) for day in expected} == expected
    assert_maps(reporting_month_of(col("x")), expected)


def test_reporting_month_uses_current_date_by_default():
    assert reporting_month() == reporting_month(date.today())


def test_month_range_is_inclusive():
    assert list(MonthRange(NOVEMBER, date(2026, 1, 1))) == [
        NOVEMBER,
        DECEMBER,
        date(2026, 1, 1),
    ]


@pytest.mark.parametrize("ends", [(DECEMBER, NOVEMBER), (NOVEMBER, date(2025, 12, 2))])
def test_month_range_rejects_invalid_bounds(ends):
    with pytest.raises(ValueError, match="month"):
        MonthRange(*ends)


def test_late_arrival_cutoff_is_start_of_day_four(assert_maps):
    loaded_at = col("x").cast("timestamp_ntz")
    assert_maps(
        is_late("november", loaded_at),
        {
            "2025-10-01": False,
            "2025-12-03 23:59:59.999999": False,
            "2025-12-04 00:00:00": True,
        },
    )


def test_tenure_includes_hire_month_if_hired_by_day_ten(assert_maps):
    assert_maps(
        computed_tenure("x", "november"),
        {
            date(2025, 8, 10): 4,
            date(2025, 8, 11): 3,
            date(2024, 12, 31): 11,
            date(2026, 1, 15): -2,
            None: None,
        },
    )


def test_tenure_bands(assert_maps):
    expected = {
        None: None,
        -1: None,
        0: "0_3",
        3: "0_3",
        4: "3_6",
        6: "3_6",
        7: "6_plus",
    }
    assert_maps(tenure_band(col("x"), prefix=""), expected)
    assert_maps(tenure_band(col("x")), {999: "experience_6_plus"})


def test_class_flags_match_exactly_and_optionally_preserve_nulls(assert_maps):
    spellings = {
        "Новостройка": True,
        "Новостройки": True,
        "новостройка": False,
        "Гараж": False,
    }
    assert_maps(class_flags("x")["new_building"], spellings | {None: False})
    assert_maps(
        class_flags("x", keep_unknown=True)["new_building"], spellings | {None: None}
    )


@pytest.mark.parametrize(
    ("changes", "admitted_by"),
    [
        ({}, ["sales", "strict"]),
        ({"employee_status": "Уволен"}, ["sales", "strict"]),
        ({"employee_work_status": "Больничный"}, ["sales"]),
        ({"employee_group_0": None}, ["sales"]),
        (
            {"department_name": "Отдел межрегиональных и международных сделок"},
            ["sales"],
        ),
        ({"department_name": "Департамент коммерческой недвижимости"}, ["strict"]),
        ({"employee_status_priority": None}, []),
        ({"employee_work_type": "риэлтор"}, []),
        ({"period": date(2025, 11, 2)}, []),
    ],
)
def test_roster_policies(passes, changes, admitted_by):
    row = employee(**changes)
    assert [
        p for p in RosterPolicy if passes("employees", row, is_on_roster(p))
    ] == admitted_by


@pytest.mark.parametrize(
    ("changes", "counts"),
    [
        ({"employee_group_0": "нЕТ", "deal_type_sell_buyer": "проДАЖА"}, True),
        ({"date_deal_findep": datetime(1970, 1, 1), "object_class": None}, True),
        ({"date_deal_findep": None}, False),
        ({"employee_group_0": "Нет "}, False),
        ({"employee_group_0": "\N{LATIN CAPITAL LETTER H}ет"}, False),
        ({"deal_type_sell_buyer": "Аренда"}, False),
    ],
)
def test_local_facts(passes, changes, counts):
    assert passes("deals", deal(**changes), is_local_fact()) is counts


SYSTEM_1 = {"kosmos": 1, "deal_status": "Закрыта", "revenue_type": "Сделка"}


@pytest.mark.parametrize(
    ("changes", "accepted_by"),
    [
        ({}, ["base", "pattern", "strict"]),
        ({"mortgage_ticket_type": "Продажа коммерческой"}, ["base", "pattern"]),
        ({"revenue_type": "КОМИССИЯ (прочая)"}, ["base", "pattern"]),
        ({"mortgage_ticket_type": "ОБЩЕЕ"}, ["base"]),
        ({"deal_sub_type": "Общий"}, ["base"]),
        ({"deal_sub_type": None}, ["base"]),
        ({"kosmos": None}, ["base"]),
        (SYSTEM_1, ["base"]),
        (
            {**SYSTEM_1, "mortgage_ticket_type": "ПРОДАЖА"},
            ["base", "pattern", "strict"],
        ),
        ({"employee_group_0": "Да"}, []),
        ({"date_close_month": None}, []),
    ],
)
def test_commission_rules(passes, changes, accepted_by):
    table = "interregional_commissions"
    row = commission(**changes)
    matched = [
        rule
        for rule in CommissionRule
        if passes(table, row, is_interregional_fact(rule))
    ]
    assert matched == accepted_by


def test_parse_legacy_date(assert_maps):
    valid = dict.fromkeys(
        ["2024-02-29", "29.02.2024", "  29.02.2024 "], date(2024, 2, 29)
    )
    invalid = ["2023-02-29", "2024-2-9", "2024-02-29\n", "\xa029.02.2024", "0000-01-01"]
    invalid += ["", None]
    assert_maps(parse_legacy_date("x"), valid | dict.fromkeys(invalid))


def test_parse_legacy_boolean(assert_maps):
    assert_maps(
        parse_legacy_boolean("x"),
        {" TRUE": True, "1": True, "False": False, "0": False, "y": None},
    )


def test_parse_csv_fields(assert_maps):
    long_name = 'a""' * 20_000
    well_formed = {
        "a,b": ["a", "b"],
        ",": ["", ""],
        ' a ,""': [" a ", ""],
        '"a,""b""","1"': ['a,"b"', "1"],
        f'"{long_name}",': [long_name.replace('""', '"'), ""],
    }
    malformed = ["", "a", "a,b,c", '"a,b', 'a"a,b', '"a"a,b', ' "a",b']
    assert_maps(parse_csv_fields(col("x"), 2), well_formed | dict.fromkeys(malformed))


def test_normalises_city_and_person_names(assert_maps):
    decomposed = "Маи\N{COMBINING BREVE}ск"
    assert_maps(
        clean_city_name(col("x")),
        {
            decomposed: "майск",
            "\xa0Г.\xa0МАЙСК ": "майск",
            "г. г. М": "г. м",
            "": "",
            None: None,
        },
    )
    assert_maps(
        clean_person_name(col("x")), {" Ёлкин  Пётр\xa0": "елкин петр", " ": None}
    )
