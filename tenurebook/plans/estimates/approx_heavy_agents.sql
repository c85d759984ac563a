SELECT
    city_name, rieltor_id,
    count(*) AS estimated_deals,
    (sum(count(*)) OVER (PARTITION BY city_name))::BIGINT AS city_deals
FROM base_facts SEMI JOIN cities USING (city_name)
WHERE rieltor_id IS NOT NULL
GROUP BY city_name, rieltor_id
QUALIFY estimated_deals * 20 >= city_deals
