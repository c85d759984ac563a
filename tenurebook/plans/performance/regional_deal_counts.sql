SELECT
    date_slice, region_name,
    count(*) AS deal_count,
    count(DISTINCT rieltor_id) AS agent_count,
    count(*) FILTER (city_id IS NULL) AS unlisted_count
FROM strict_facts
SEMI JOIN sales_agents USING (date_slice, rieltor_id)
LEFT JOIN (SELECT DISTINCT ON (city_name) * FROM cities ORDER BY city_id) USING (city_name)
WHERE classed
GROUP BY ALL
