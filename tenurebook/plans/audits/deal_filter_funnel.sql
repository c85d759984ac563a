SELECT
    source, date_slice,
    count(*) AS raw_rows,
    count(*) FILTER (lower(employee_group_0) = 'нет') AS group_rows,
    count(*) FILTER (rule_strict) AS fact_rows,
    count(*) FILTER (rule_strict AND classed) AS classed_rows,
    count(posts) FILTER (rule_strict AND classed) AS matched_rows,
    coalesce(sum(posts) FILTER (rule_strict AND classed), 0)::BIGINT AS detail_rows
FROM feed_rows
LEFT JOIN (SELECT date_slice, rieltor_id, count(*) AS posts FROM sales_agents GROUP BY ALL)
    USING (date_slice, rieltor_id)
GROUP BY ALL
