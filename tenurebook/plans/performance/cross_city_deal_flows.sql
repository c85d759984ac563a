WITH flows AS (
    SELECT
        home_city, city_name AS deal_city,
        count(*) AS deal_count, count(DISTINCT rieltor_id) AS agent_count
    FROM base_facts JOIN agent_months USING (date_slice, rieltor_id)
    WHERE classed AND home_city <> city_name
    GROUP BY ALL
)
SELECT
    flows.*,
    coalesce(back.deal_count, 0) AS return_count,
    flows.deal_count / sum(flows.deal_count) OVER (PARTITION BY flows.home_city) AS outflow_share
FROM flows
LEFT JOIN flows AS back ON back.home_city = flows.deal_city AND back.deal_city = flows.home_city
