"""Declared schemas of the source tables and of the published reports, as Spark DDL."""

SOURCE_SCHEMAS = {
    # Monthly staff snapshots. hrm, hsd and msd are the regional head, sales head and team manager.
    "employees": """
        employee_id bigint, period date, employee_name string, city_name string,
        hrm_id bigint, hrm_name string, hsd_id bigint, hsd_name string,
        msd_id bigint, msd_name string, date_employment date, experience_month int,
        employee_type string, employee_work_type string, employee_work_status string,
        employee_status string, department_name string, employee_status_priority boolean,
        employee_group_0 boolean
    """,
    # Local deals, one row per agent and deal side.
    "deals": """
        deal_id bigint, rieltor_id bigint, date_deal_findep timestamp_ntz, city_name string,
        object_class string, deal_type_sell_buyer string, employee_group_0 string,
        scripts_indicator boolean, note string, loaded_at timestamp_ntz
    """,
    # Payment lines of interregional deals. kosmos identifies which of two systems is the source.
    "interregional_commissions": """
        commission_id bigint, deal_id bigint, rieltor_id bigint, date_close_month date,
        city_name string, object_class string, employee_group_0 string, kosmos int,
        deal_status string, deal_sub_type string, mortgage_ticket_type string,
        revenue_type string, scripts_indicator boolean, loaded_at timestamp_ntz
    """,
    # Deposits paid toward a deal.
    "deposits": """
        deposit_id bigint, deal_id bigint, rieltor_id bigint, date_deposit date, city_name string,
        deposit_status string, employee_work_status string, employee_status string,
        employee_work_type string, employee_group_0 string, employee_status_priority boolean,
        department_name string, loaded_at timestamp_ntz
    """,
    # The legacy system's export of local and interregional deals.
    "legacy_deals": """
        deal_id bigint, rieltor_id bigint, date_deal_fin string, status_deal string,
        city_name string, podtip string, status_priority string, uchit string,
        department_name string, type_position string, group_0_day_deal string,
        type_ticket string, type_platezh string, deal_or_service string
    """,
    # The legacy system's export of deposits.
    "legacy_deposits": """
        deposit_id bigint, rieltor_id bigint, date_deposit string, city_name string,
        work_status string, status_deposit string, user_status string, uchit string,
        group_o string, status_priority string, department string
    """,
    # Raw lines of manually maintained city-by-band CSV files.
    "extract_lines": "file_id bigint, line_no int, uploaded_at timestamp_ntz, line_text string",
    # Lookup table of cities with an office.
    "cities": "city_id bigint, city_name string, region_name string",
    # The log of calls that refreshed the stored agent slices.
    "refresh_calls": "call_id bigint, called_at timestamp_ntz, p_date_slice date",
}

# Tables that may be partitioned by month, mapped to the date column the month is derived from.
MONTH_DATE_COLUMNS = {
    "employees": "period",
    "deals": "date_deal_findep",
    "interregional_commissions": "date_close_month",
    "deposits": "date_deposit",
}

DETAIL_SCHEMA = """
    deal_date timestamp_ntz, city_name string, hsd_name string, msd_name string,
    rieltor_name string, rieltor_id bigint, date_employment date, experience_ten_days int,
    old_experience_ten_days int, experience string, old_experience string, country_house boolean,
    secondary_apartment boolean, commercial boolean, new_building boolean, other_income boolean,
    scripts_indicator boolean
"""

SUMMARY_SCHEMA = """
    city_name string, hsd_name string, msd_name string, rieltor_name string,
    experience_ten_days bigint, old_experience_ten_days bigint,
    experience bigint, old_experience bigint,
    experience_0_3 bigint, experience_3_6 bigint, experience_6_plus bigint,
    old_experience_0_3 bigint, old_experience_3_6 bigint, old_experience_6_plus bigint
"""

SLICE_SCHEMA = """
    date_slice date, city_name string, hrm_id bigint, hrm_name string, hsd_id bigint,
    hsd_name string, msd_id bigint, msd_name string, rieltor_id bigint, rieltor_name string,
    country_house boolean, secondary_apartment boolean, commercial boolean, new_building boolean,
    other_income boolean, experience_ten_days int, old_experience_ten_days int,
    experience string, old_experience string
"""
