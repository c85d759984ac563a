SELECT
    date_slice, rieltor_id, only_on,
    min(employee_work_status) AS work_status,
    min(department_name) AS department_name,
    bool_or(employee_group_0 IS TRUE) AS group_0,
    coalesce(max(strict_deals), 0) AS deal_count
FROM (
    SELECT 'sales' AS only_on, *
    FROM sales_agents ANTI JOIN strict_agents USING (date_slice, rieltor_id)
    UNION ALL
    SELECT 'strict', * FROM strict_agents ANTI JOIN sales_agents USING (date_slice, rieltor_id)
) LEFT JOIN volumes USING (date_slice, rieltor_id)
GROUP BY ALL
