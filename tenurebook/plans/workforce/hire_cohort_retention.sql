WITH cohorts AS (SELECT rieltor_id, min(date_slice) AS cohort_month FROM agent_months GROUP BY ALL),
follow_ups AS (
    SELECT
        *,
        unnest(generate_series(
            0, date_diff('month', cohort_month, (SELECT max(date_slice) FROM agent_months))
        ))::INT AS months_since
    FROM cohorts
)
SELECT
    cohort_month, months_since,
    count(*) AS cohort_size,
    count(m.date_slice) AS on_roster,
    count(*) FILTER (active) AS active_agents,
    count(m.date_slice) / count(*) AS retention
FROM follow_ups AS f
LEFT JOIN agent_months AS m
    ON m.rieltor_id = f.rieltor_id AND m.date_slice = cohort_month + to_months(months_since)
GROUP BY ALL
