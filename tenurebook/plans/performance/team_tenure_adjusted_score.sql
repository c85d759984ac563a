WITH expectations AS (
    SELECT *, avg(active::INT) OVER (PARTITION BY date_slice, experience) AS expectation
    FROM (SELECT DISTINCT date_slice, rieltor_id, msd_id, experience, active FROM seats)
)
SELECT
    date_trunc('quarter', date_slice)::DATE AS quarter_start, msd_id,
    count(*) AS seat_count,
    count(*) FILTER (active) AS active_count,
    sum(expectation) AS expected_count,
    active_count / nullif(expected_count, 0) AS score
FROM expectations
WHERE msd_id IS NOT NULL
GROUP BY quarter_start, msd_id
