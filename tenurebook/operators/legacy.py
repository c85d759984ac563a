"""Conform legacy system exports to the current schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nullif

from tenurebook.functions.parsing import parse_legacy_date, parse_legacy_boolean

# Legacy-to-current name mappings for columns whose values need no conversion.
# "uchit" means something different in each export.
DEAL_RENAMES = {
    "status_deal": "deal_status",
    "podtip": "deal_sub_type",
    "uchit": "msd_rieltor_result",
    "type_position": "employee_type",
    "group_0_day_deal": "employee_group_0",
    "type_ticket": "mortgage_ticket_type",
}
DEPOSIT_RENAMES = {
    "work_status": "employee_work_status",
    "status_deposit": "deposit_status",
    "user_status": "employee_status",
    "uchit": "employee_work_type",
    "group_o": "employee_group_0",
    "department": "department_name",
}


def conform_legacy_deals(export: DataFrame) -> DataFrame:
    """Conform deals with a parseable date. The export covers both feeds, so both dates are set."""
    parsed_date = parse_legacy_date("date_deal_fin")
    payment_type = nullif("type_platezh", lit(""))
    return (
        export.filter(parsed_date.isNotNull())
        .withColumnsRenamed(DEAL_RENAMES)
        .select(
            "deal_id",
            "rieltor_id",
            parsed_date.cast("timestamp_ntz").alias("date_deal_findep"),
            parsed_date.alias("date_close_month"),
            "deal_status",
            "city_name",
            "deal_sub_type",
            parse_legacy_boolean("status_priority").alias("employee_status_priority"),
            "msd_rieltor_result",
            "department_name",
            "employee_type",
            "employee_group_0",
            "mortgage_ticket_type",
            coalesce(payment_type, "deal_or_service").alias("revenue_type"),
        )
    )


def conform_legacy_deposits(export: DataFrame) -> DataFrame:
    """Conform deposits with a parseable date."""
    parsed_date = parse_legacy_date("date_deposit")
    return (
        export.filter(parsed_date.isNotNull())
        .withColumnsRenamed(DEPOSIT_RENAMES)
        .select(
            "deposit_id",
            "rieltor_id",
            parsed_date.alias("date_deposit"),
            "city_name",
            "employee_work_status",
            "deposit_status",
            "employee_status",
            "employee_work_type",
            "employee_group_0",
            parse_legacy_boolean("status_priority").alias("employee_status_priority"),
            "department_name",
        )
    )


def filter_unparseable_dates(export: DataFrame, date_column: str) -> DataFrame:
    """Return the raw rows that conforming drops because their date can't be parsed."""
    return export.filter(parse_legacy_date(date_column).isNull())
