WITH by_class AS (
    SELECT
        date_slice, rieltor_id, property_class,
        bool_and(late) AS gained,
        count(*) FILTER (late) AS late_facts,
        max(loaded_at) FILTER (late) AS latest_load
    FROM base_facts SEMI JOIN sales_agents USING (date_slice, rieltor_id)
    WHERE classed
    GROUP BY ALL
)
SELECT
    date_slice, rieltor_id,
    if(bool_and(gained), 'added', 'changed') AS change_kind,
    string_agg(property_class, ',' ORDER BY property_class) FILTER (gained) AS gained_flags,
    sum(late_facts)::BIGINT AS late_count,
    max(latest_load) AS last_loaded_at
FROM by_class
GROUP BY ALL
HAVING bool_or(gained)
