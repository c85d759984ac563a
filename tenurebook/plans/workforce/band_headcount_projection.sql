WITH RECURSIVE chosen AS (
    SELECT date_slice, rieltor_id, city_name, experience
    FROM sales_agents
    WHERE experience IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date_slice, rieltor_id ORDER BY experience_ten_days DESC, city_name NULLS LAST
    )
),
moves AS (
    SELECT
        own.*, later.experience AS next_band, earlier.rieltor_id IS NULL AS is_new,
        min(own.date_slice) OVER () AS first_month, max(own.date_slice) OVER () AS last_month
    FROM chosen AS own
    LEFT JOIN chosen AS later
        ON later.rieltor_id = own.rieltor_id
        AND later.date_slice = own.date_slice + INTERVAL 1 MONTH
    LEFT JOIN chosen AS earlier
        ON earlier.rieltor_id = own.rieltor_id
        AND earlier.date_slice = own.date_slice - INTERVAL 1 MONTH
),
rates AS (
    SELECT experience, next_band, count(*) / sum(count(*)) OVER (PARTITION BY experience) AS rate
    FROM moves
    WHERE date_slice < last_month
    GROUP BY experience, next_band
),
cells AS (
    SELECT
        city_name, band AS experience, last_month,
        count(*) FILTER (m.experience = band AND date_slice = last_month)::DOUBLE AS headcount,
        count(*) FILTER (m.experience = band AND is_new AND date_slice > first_month)
            / greatest(date_diff('month', first_month, last_month), 1) AS inflow
    FROM (
        SELECT *, unnest(['experience_0_3', 'experience_3_6', 'experience_6_plus']) AS band
        FROM moves
    ) AS m
    GROUP BY city_name, band, first_month, last_month
),
projection AS (
    SELECT city_name, experience, 0 AS step, last_month AS date_slice, headcount FROM cells
    UNION ALL
    SELECT
        c.city_name, c.experience, p.step + 1, (p.date_slice + INTERVAL 1 MONTH)::DATE,
        c.inflow + sum(p.headcount * coalesce(r.rate, 0))
    FROM projection AS p
    JOIN cells AS c ON c.city_name IS NOT DISTINCT FROM p.city_name
    LEFT JOIN rates AS r ON r.experience = p.experience AND r.next_band = c.experience
    WHERE p.step < 12
    GROUP BY c.city_name, c.experience, c.inflow, p.step, p.date_slice
)
SELECT * FROM projection WHERE step > 0
