"""Small edge-case tables: nulls, duplicates, conflicts, ties, boundary dates and malformed text.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
pools, so keys collide far more often than in real data.
"""

import random
import unicodedata
from datetime import date, datetime, time, timedelta

from tenurebook.functions.months import MonthRange
from tests.rows import commission, deal, deposit, employee

# The April 2025 snapshot is deliberately missing.
MONTHS = [
    m for m in MonthRange(date(2024, 10, 1), date(2025, 12, 1)) if m != date(2025, 4, 1)
]
AGENTS = [-3, 0, *range(1, 22), 2**62]
LISTED_CITIES = ["Ольхайск", "Ольхайск", "Ольхов", 'Вязы, "Южные"', "Ив", "ВЯЗ", "Вяз"]
CITIES = [
    *LISTED_CITIES * 3,
    *(
        None,
        "",
        " ",
        "ольхайск",
        " Ольхов\xa0",
        "г. Вяз",
        "г. г. Вяз",
        "Ольхаск",
        "Олхьов",
        "И",
    ),
    *("Далёкое", "two\nlines", "#1", "back\\slash", "🏠Вяз"),
    unicodedata.normalize("NFD", "Ольхайск"),
]
CLASSES = [
    *(
        "Загородная",
        "Вторичная",
        "Квартира",
        "Коммерческая",
        "Новостройка",
        "Новостройки",
    ),
    *("Прочие поступления", "Гараж", "квартира", "", None),
]
GROUPS = ["нет", "НЕТ", "нЕт", "Да", "нет ", "Hет", "", None]
DEPARTMENTS = [
    *("Отдел новостроек", "Департамент коммерческой недвижимости", "Бухгалтерия", None),
    "Отдел межрегиональных и международных сделок",
]
LEGACY_DATES = [
    *(
        "2024-01-01",
        "31.03.2024",
        " 2024-02-29 ",
        "15.02.2024",
        "2024-04-01",
        "31.12.2023",
    )
    * 3,
    *(
        "2023-02-29",
        "31.04.2024",
        "2024-1-5",
        "2024-01-05\n",
        "\t2024-01-05",
        "0000-01-01",
    ),
    *("2024-01-05 10:00", "２０２４-01-05", "05/01/2024", "0001-01-01", "", None),
]
LEGACY_FLAGS = ["1", "0", " TRUE ", "False", "yes", "\t1", "", None]
HEADER = "city_name,experience_0_3,experience_3_6,experience_6_plus,sum,"


class _RandomDataGenerator(random.Random):
    def spoil(self, row: dict, probability: float, **pools: list) -> dict:
        """Return a copy of the row with fields randomly replaced by values from their pools."""
        selected_columns = [name for name in pools if self.random() < probability]
        return row | {name: self.choice(pools[name]) for name in selected_columns}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def moment(self) -> datetime:
        month = self.choice(
            [*MONTHS, *MONTHS[-2:-1] * 4, date(2024, 1, 1), date(2024, 4, 1)]
        )
        offset = self.choice(
            [timedelta(), -timedelta.resolution, timedelta(14.5), timedelta(-46)]
        )
        return datetime.combine(month, time()) + offset

    def feed_row(self, template: dict, date_column: str) -> dict:
        event_time = self.moment()
        use_hot_key = self.random() < 1 / 3
        row = template | {
            "deal_id": self.randrange(40),
            "rieltor_id": 1 if use_hot_key else self.choice([*AGENTS, None, 77]),
            date_column: (
                event_time if date_column == "date_deal_findep" else event_time.date()
            ),
            "city_name": self.choice(CITIES),
            "object_class": self.choice(CLASSES),
            "scripts_indicator": self.choice([True, False, None]),
            "loaded_at": event_time
            + timedelta(self.choice([-1, 0, 1, 3, 4, 33, 34, 366, 367])),
        }
        outlier_dates = [
            type(row[date_column])(year, 12, 31) for year in (25, 1970, 2052, 9999)
        ]
        row = self.spoil(row, 0.05, **{date_column: [None, *outlier_dates]})
        return self.spoil(row, 0.2, employee_group_0=GROUPS)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, deterministically for a given seed."""
    rng = _RandomDataGenerator(seed)
    return {
        "employees": rng.with_repeats(_generate_employees(rng)),
        "deals": rng.with_repeats([_generate_deal(rng) for _ in range(700)]),
        "interregional_commissions": rng.with_repeats(
            [_generate_commission(rng) for _ in range(500)]
        ),
        "deposits": rng.with_repeats([_generate_deposit(rng) for _ in range(300)]),
        "legacy_deals": rng.with_repeats(
            [_generate_legacy_row(rng) for _ in range(150)]
        ),
        "legacy_deposits": rng.with_repeats(
            [_generate_legacy_row(rng) for _ in range(150)]
        ),
        "extract_lines": [
            line
            for file_id in range(25)
            for line in _generate_extract_file(rng, file_id)
        ],
        "cities": [
            {
                "city_id": 50 - i,
                "city_name": name,
                "region_name": rng.choice(["N", "S", None]),
            }
            for i, name in enumerate(LISTED_CITIES)
        ],
        "refresh_calls": [
            _generate_refresh_call(rng, call_id) for call_id in range(40)
        ],
    }


def _generate_employees(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for agent in AGENTS:
        start_index = rng.choice([0, 0, rng.randrange(len(MONTHS))])
        defaults = {
            "city_name": rng.choice(CITIES),
            "employee_name": f"Namesake {agent % 4}",
        }
        for tenure, month in enumerate(MONTHS[start_index:]):
            hire_date = MONTHS[start_index].replace(day=rng.choice([10, 11]))
            row = employee(
                agent,
                month,
                experience_month=tenure,
                date_employment=hire_date,
                **defaults,
            )
            rows += [
                _corrupt_employee(rng, row)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
            ]
    return [*rows, employee(77, date(2026, 1, 15))]


def _corrupt_employee(rng: _RandomDataGenerator, row: dict) -> dict:
    return rng.spoil(
        rng.spoil(
            row, 0.15, city_name=CITIES, experience_month=[None, -1, 3, 4, 7, 2**31 - 1]
        ),
        0.05,
        period=[row["period"].replace(day=2)],
        employee_name=[None, ""],
        hrm_id=[None, 1],
        hsd_id=[None, 2],
        msd_id=[None, 3],
        msd_name=[None],
        date_employment=[None, date(2052, 3, 1), date(1970, 1, 31)],
        employee_type=[None, "специалист отдела продаж"],
        employee_work_status=[None, "Больничный", "В ежегодном отпуске"],
        department_name=DEPARTMENTS,
        employee_status_priority=[None, False],
        employee_group_0=[None, True],
    )


def _generate_deal(rng: _RandomDataGenerator) -> dict:
    return rng.spoil(
        rng.feed_row(deal(), "date_deal_findep"),
        0.3,
        deal_type_sell_buyer=["ПРОДАЖА", "проДажа", "Аренда", "Покупка ", None],
        note=["", "null", "two\nlines", "x" * 30_000, "x" * 29_999 + "y"],
    )


def _generate_commission(rng: _RandomDataGenerator) -> dict:
    kosmos_commission = commission(
        kosmos=1,
        deal_status="Закрыта",
        mortgage_ticket_type="ПоКупка",
        revenue_type="Сделка",
    )
    return rng.spoil(
        rng.feed_row(rng.choice([commission(), kosmos_commission]), "date_close_month"),
        0.12,
        deal_id=[None],
        kosmos=[0, 1, 2, None],
        deal_status=["Закрыта", "Закрыта (успех)", "закрыта", None],
        deal_sub_type=["Общий", "общий", None],
        mortgage_ticket_type=["ОБЩЕЕ", "Продажа коммерческой", "продажа", "", None],
        revenue_type=["КОМИССИЯ (прочая)", " Комиссия (услуга)", "Сделка", None],
    )


def _generate_deposit(rng: _RandomDataGenerator) -> dict:
    row = rng.feed_row(deposit(deposit_id=rng.randrange(120)), "date_deposit")
    return rng.spoil(row, 0.15, deal_id=[None], deposit_status=["Возвращен", "", None])


def _generate_legacy_row(rng: _RandomDataGenerator) -> dict:
    """Generate a row for either legacy export; each table selects its own columns."""
    text_columns = (
        "podtip",
        "uchit",
        "type_platezh",
        "deal_or_service",
        "status_deposit",
        "group_o",
    )
    return {
        "deal_id": rng.randrange(40),
        "deposit_id": rng.randrange(100, 140),
        "rieltor_id": rng.choice([1, 1, 2, None]),
        "date_deal_fin": rng.choice(LEGACY_DATES),
        "date_deposit": rng.choice(LEGACY_DATES),
        "city_name": rng.choice(CITIES),
        "status_priority": rng.choice(LEGACY_FLAGS),
    } | {name: rng.choice([name, "", " ", None]) for name in text_columns}


def _generate_refresh_call(rng: _RandomDataGenerator, call_id: int) -> dict:
    called_at = rng.moment() + timedelta(rng.choice([0, 2, 3]))
    requested_date = rng.choice([None, None, rng.moment().date()])
    return {"call_id": call_id, "called_at": called_at, "p_date_slice": requested_date}


def _generate_extract_file(rng: _RandomDataGenerator, file_id: int) -> list[dict]:
    header = HEADER + rng.choice(
        [*("date_slice", "date_deal", "date_deposit") * 3, "date", ""]
    )
    texts = [header, *(_generate_extract_line(rng) for _ in range(20))]
    uploaded_at = datetime(2023, 1, rng.randint(1, 3))
    lines = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "uploaded_at": uploaded_at,
            "line_text": rng.choice(["", "", "\ufeff"])
            + text
            + rng.choice(["", "", "\r"]),
        }
        for line_no, text in enumerate(texts, start=1)
    ]
    return lines[1:] if file_id == 0 else lines


def _generate_extract_line(rng: _RandomDataGenerator) -> str:
    counts = [rng.randrange(3) for _ in range(3)]
    fields = [
        rng.choice(["Вяз", '"Вяз"', " Вяз", '"Вязы, ""Южные"""']),
        *(str(count or rng.choice(["", '""', "0"])) for count in counts),
        str(sum(counts)),
        rng.choice(["2022-01-01", '"2022-02-01"', "2022-03-01"]),
    ]
    edge_values = [
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        "1,2",
        "-1",
        " 1",
        "1\n",
        "٣",
        "1234567890",
        '"007"',
    ]
    edge_values += ["2022-01-02", "2022-13-01", "2022-1-01", "0000-01-01", "999999999"]
    corrupted_fields = [
        rng.choice(edge_values) if rng.random() < 0.08 else field for field in fields
    ]
    return ",".join(corrupted_fields[: rng.choice([6] * 20 + [0, 5])])
