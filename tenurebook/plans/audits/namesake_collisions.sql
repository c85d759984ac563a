SELECT
    date_slice, city_name, hsd_name, msd_name, rieltor_name, rieltor_id,
    count(*) AS deal_count,
    (sum(count(*)) OVER summary_row)::BIGINT AS group_deals,
    count(*) OVER summary_row AS group_agents
FROM pairs
WHERE rule_strict
GROUP BY date_slice, city_name, hsd_name, msd_name, rieltor_name, rieltor_id
WINDOW summary_row AS (PARTITION BY date_slice, city_name, hsd_name, msd_name, rieltor_name)
QUALIFY group_agents > 1
