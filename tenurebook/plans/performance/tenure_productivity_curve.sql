SELECT
    measure, tenure,
    count(*) AS case_count,
    avg((volume > 0)::INT) AS active_share,
    avg(volume) AS mean_deals,
    list(volume ORDER BY volume)[(case_count + 1) // 2] AS median_deals,
    list(volume ORDER BY volume)[(case_count * 9 + 9) // 10] AS p90_deals
FROM tenure_cases
GROUP BY measure, tenure
