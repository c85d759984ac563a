SELECT
    f.source, f.deal_id, f.rieltor_id, f.date_slice,
    CASE
        WHEN f.rieltor_id IS NULL THEN 'no_agent'
        WHEN f.rieltor_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_agent'
        WHEN NOT EXISTS (FROM snapshots WHERE employee_id = f.rieltor_id AND period = f.date_slice)
            THEN 'not_in_snapshot'
        ELSE 'filtered_out'
    END AS reason,
    earlier.date_slice AS last_roster_month,
    earlier.home_city AS last_city
FROM (FROM strict_facts ANTI JOIN sales_agents USING (date_slice, rieltor_id) WHERE classed) AS f
ASOF LEFT JOIN agent_months AS earlier
    ON f.rieltor_id = earlier.rieltor_id AND f.date_slice > earlier.date_slice
