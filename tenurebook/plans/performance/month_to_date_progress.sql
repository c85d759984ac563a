WITH agent_days AS (
    SELECT
        *,
        unnest(generate_series(date_slice, last_day(date_slice), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM (SELECT DISTINCT date_slice, experience, rieltor_id, first_deal_day FROM seats)
    WHERE experience IS NOT NULL
)
SELECT
    report_date, experience,
    count(*) AS roster_agents,
    count(*) FILTER (first_deal_day = report_date) AS new_agents,
    count(*) FILTER (first_deal_day <= report_date) AS active_agents,
    active_agents / roster_agents AS active_share
FROM agent_days
GROUP BY report_date, experience
