WITH idle AS (SELECT rieltor_id, date_slice FROM agent_months WHERE NOT active),
starts AS (FROM idle EXCEPT SELECT rieltor_id, (date_slice + INTERVAL 1 MONTH)::DATE FROM idle),
ends AS (FROM idle EXCEPT SELECT rieltor_id, (date_slice - INTERVAL 1 MONTH)::DATE FROM idle),
spells AS (
    SELECT s.rieltor_id, s.date_slice AS first_month, min(e.date_slice) AS last_month
    FROM starts AS s JOIN ends AS e ON e.rieltor_id = s.rieltor_id AND e.date_slice >= s.date_slice
    GROUP BY ALL
)
SELECT
    spells.*,
    (date_diff('month', first_month, last_month) + 1)::INT AS month_count,
    CASE
        WHEN last_month = (SELECT max(date_slice) FROM agent_months) THEN 'open'
        WHEN next_month.active THEN 'deal'
        ELSE 'left'
    END AS outcome
FROM spells
LEFT JOIN agent_months AS next_month
    ON next_month.rieltor_id = spells.rieltor_id
    AND next_month.date_slice = last_month + INTERVAL 1 MONTH
WHERE month_count >= 3
