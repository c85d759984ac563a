SELECT
    date_slice, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name,
    rieltor_id, rieltor_name, date_employment,
    experience_ten_days, old_experience_ten_days, experience, old_experience
FROM sales_agents
