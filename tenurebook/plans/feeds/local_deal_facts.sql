SELECT
    deal_id, deal_date, date_slice, city_name, rieltor_id,
    country_house, secondary_apartment, commercial, new_building, other_income, scripts_indicator
FROM local_facts
