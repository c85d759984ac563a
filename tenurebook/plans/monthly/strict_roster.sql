SELECT
    date_slice, city_name, hsd_name, msd_name, rieltor_name, rieltor_id, date_employment,
    experience_ten_days AS experience_metric, old_experience_ten_days AS old_experience_month
FROM strict_agents SEMI JOIN closed USING (date_slice)
