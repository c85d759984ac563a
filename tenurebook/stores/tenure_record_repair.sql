WITH records AS (
    SELECT DISTINCT
        employee_id, date_employment, period AS date_slice, experience_month AS recorded_tenure,
        year(period) * 12 + month(period) AS month_no
    FROM snapshots
    WHERE date_employment IS NOT NULL
),
starts AS (
    SELECT employee_id, date_employment, month_no - recorded_tenure AS start_no
    FROM records
    WHERE recorded_tenure IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY count(*) >= 2
        AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY employee_id, date_employment)
)
SELECT
    employee_id, date_employment, date_slice, recorded_tenure,
    (month_no - start_no)::INT AS repaired_tenure,
    'experience_' || recorded.short_label AS recorded_band,
    'experience_' || repaired.short_label AS repaired_band
FROM records
JOIN starts USING (employee_id, date_employment)
LEFT JOIN bands AS recorded ON recorded_tenure BETWEEN recorded.lowest AND recorded.highest
LEFT JOIN bands AS repaired ON month_no - start_no BETWEEN repaired.lowest AND repaired.highest
WHERE recorded_tenure IS DISTINCT FROM month_no - start_no
