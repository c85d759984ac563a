WITH cases AS (
    SELECT d.date_slice, d.city_name, min(f.deal_date::DATE - d.date_deposit) AS wait
    FROM counted_deposits AS d
    LEFT JOIN local_facts AS f
        ON f.deal_id = d.deal_id AND f.deal_date::DATE - d.date_deposit BETWEEN 0 AND 90
    GROUP BY d.deposit_id, d.deal_id, d.date_deposit, d.date_slice, d.city_name
)
SELECT
    date_slice, city_name,
    count(*) AS deposit_count,
    count(wait) AS converted_count,
    count(wait) / count(*) AS conversion_rate,
    median(wait)::DOUBLE AS median_days
FROM cases
GROUP BY ALL
