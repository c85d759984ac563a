SELECT
    deal_id, rieltor_id, day::TIMESTAMP AS date_deal_findep, day AS date_close_month,
    status_deal AS deal_status, city_name, podtip AS deal_sub_type,
    MAP {'1': true, 'true': true, '0': false, 'false': false}[lower(trim(status_priority, ' '))]
        AS employee_status_priority,
    uchit AS msd_rieltor_result, department_name, type_position AS employee_type,
    group_0_day_deal AS employee_group_0, type_ticket AS mortgage_ticket_type,
    if(type_platezh <> '', type_platezh, deal_or_service) AS revenue_type
FROM legacy_deals JOIN readable_dates ON date_deal_fin = written
