WITH posts AS (
    SELECT employee_id, period, city_name, department_name, hrm_id, hsd_id, msd_id
    FROM snapshots
    WHERE employee_status_priority
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id, period
        ORDER BY
            city_name NULLS LAST, department_name NULLS LAST,
            hrm_id NULLS LAST, hsd_id NULLS LAST, msd_id NULLS LAST
    )
),
marked AS (
    SELECT
        *,
        year(period) * 12 + month(period) - row_number() OVER (
            PARTITION BY employee_id, city_name, department_name, hrm_id, hsd_id, msd_id
            ORDER BY period
        ) AS run
    FROM posts
),
runs AS (
    SELECT * EXCLUDE (period), min(period) AS valid_from, max(period) AS last_month
    FROM marked
    GROUP BY ALL
)
SELECT
    employee_id, valid_from,
    if(last_month < (SELECT max(period) FROM snapshots), last_month + INTERVAL 1 MONTH, NULL)::DATE
        AS valid_to,
    (row_number() OVER (PARTITION BY employee_id ORDER BY valid_from))::INT AS version,
    city_name, department_name, hrm_id, hsd_id, msd_id
FROM runs
