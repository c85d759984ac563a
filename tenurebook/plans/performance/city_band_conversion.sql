SELECT
    date_slice, seats.city_name, experience,
    count(DISTINCT rieltor_id) AS roster_agents,
    count(DISTINCT rieltor_id) FILTER (active) AS deal_agents,
    count(DISTINCT rieltor_id) FILTER (deposit_id IS NOT NULL) AS deposit_agents,
    count(DISTINCT rieltor_id) FILTER (active AND deposit_id IS NOT NULL) AS both_agents,
    deal_agents / roster_agents AS deal_share,
    deposit_agents / roster_agents AS deposit_share
FROM seats LEFT JOIN counted_deposits USING (date_slice, rieltor_id)
GROUP BY date_slice, seats.city_name, experience
