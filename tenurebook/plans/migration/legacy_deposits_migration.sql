SELECT
    deposit_id, rieltor_id, day AS date_deposit, city_name, work_status AS employee_work_status,
    status_deposit AS deposit_status, user_status AS employee_status, uchit AS employee_work_type,
    group_o AS employee_group_0,
    MAP {'1': true, 'true': true, '0': false, 'false': false}[lower(trim(status_priority, ' '))]
        AS employee_status_priority,
    department AS department_name
FROM legacy_deposits JOIN readable_dates ON legacy_deposits.date_deposit = written
