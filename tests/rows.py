"""Source row factories for tests. By default, each row counts toward November 2025.

All people, cities and deals are fictional.
"""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tenurebook.sources.schemas import SOURCE_SCHEMAS

SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER = (
    date(2025, month, 1) for month in (9, 10, 11, 12)
)
NOVEMBER_CLOSE_DATE = date(2025, 12, 2)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def noon(month: date, day: int = 15) -> datetime:
    return datetime(month.year, month.month, day, 12)


def employee(employee_id: int = 1, period: date = NOVEMBER, **changes) -> dict:
    return {
        "employee_id": employee_id,
        "period": period,
        "employee_name": f"Agent {employee_id}",
        "city_name": "Alder",
        "hrm_id": 901,
        "hrm_name": "Regional head",
        "hsd_id": 902,
        "hsd_name": "Sales head",
        "msd_id": 903,
        "msd_name": "Team manager",
        "date_employment": date(2025, 1, 20),
        "experience_month": 10,
        "employee_type": "Специалист отдела продаж",
        "employee_work_type": "Риэлтор",
        "employee_work_status": "В работе",
        "employee_status": "Активен",
        "department_name": "Отдел продаж",
        "employee_status_priority": True,
        "employee_group_0": False,
    } | changes


def deal(rieltor_id: int | None = 1, month: date = NOVEMBER, **changes) -> dict:
    return {
        "deal_id": 1,
        "rieltor_id": rieltor_id,
        "date_deal_findep": noon(month),
        "city_name": "Alder",
        "object_class": "Квартира",
        "deal_type_sell_buyer": "Покупка",
        "employee_group_0": "Нет",
        "scripts_indicator": True,
        "loaded_at": noon(month, 16),
    } | changes


def commission(rieltor_id: int | None = 1, month: date = NOVEMBER, **changes) -> dict:
    return {
        "commission_id": 1,
        "deal_id": 2,
        "rieltor_id": rieltor_id,
        "date_close_month": month.replace(day=20),
        "city_name": "Birch",
        "object_class": "Коммерческая",
        "employee_group_0": "нет",
        "kosmos": 0,
        "deal_status": "Закрыта (успех)",
        "deal_sub_type": "Частный",
        "mortgage_ticket_type": "Новостройки",
        "revenue_type": "Комиссия (услуга)",
        "scripts_indicator": False,
        "loaded_at": noon(month, 21),
    } | changes


def deposit(rieltor_id: int | None = 1, month: date = NOVEMBER, **changes) -> dict:
    return {
        "deposit_id": 1,
        "deal_id": 1,
        "rieltor_id": rieltor_id,
        "date_deposit": month.replace(day=5),
        "city_name": "Alder",
        "deposit_status": "Принят",
        "employee_group_0": "Нет",
        "loaded_at": noon(month, 6),
    } | changes


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source table's declared schema. Omitted columns are null."""
    columns = (column.split() for column in SOURCE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    return pa.Table.from_pylist(rows, schema)


def add_file(
    data_dir: Path | str, table_name: str, rows: list[dict], without: str = ""
) -> None:
    """Append a Parquet file to a table's directory, omitting any columns named in ``without``."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    table = arrow_table(table_name, rows).drop_columns(without.split())
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table_name in SOURCE_SCHEMAS.keys() | tables.keys():
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, nulls first, or scalars if one is given."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows
