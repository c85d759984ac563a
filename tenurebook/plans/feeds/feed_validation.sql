WITH arrivals AS (
    SELECT
        if(source = 'local', 'deals', 'interregional_commissions') AS feed,
        deal_date::DATE AS day, rieltor_id, city_name, employee_group_0, loaded_at
    FROM feed_rows
    UNION ALL
    SELECT 'deposits', date_deposit, rieltor_id, city_name, employee_group_0, loaded_at
    FROM deposits
),
judged AS (
    SELECT
        feed,
        date_trunc('month', loaded_at)::DATE AS load_month,
        CASE
            WHEN rieltor_id IS NULL THEN 'no_agent'
            WHEN day IS NULL THEN 'no_date'
            WHEN day > loaded_at::DATE THEN 'future_date'
            WHEN loaded_at::DATE - day > 366 THEN 'stale_date'
            WHEN rieltor_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_agent'
            WHEN (city_name IN (SELECT city_name FROM cities)) IS NOT TRUE THEN 'unknown_city'
            WHEN (lower(employee_group_0) IN ('да', 'нет')) IS NOT TRUE THEN 'bad_group'
            ELSE 'ok'
        END AS verdict
    FROM arrivals
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
