WITH quarters AS (
    SELECT
        date_trunc('quarter', date_slice)::DATE AS quarter_start, property_class,
        count(*) AS deal_count, list(experience_ten_days ORDER BY experience_ten_days) AS tenures
    FROM pairs
    WHERE rule_strict AND experience_ten_days >= 0
    GROUP BY ALL
)
SELECT
    quarter_start, property_class, deal_count,
    tenures[(deal_count + 3) // 4] AS p25,
    tenures[(deal_count + 1) // 2] AS p50,
    tenures[(deal_count * 3 + 3) // 4] AS p75
FROM quarters
