WITH delays AS (
    SELECT source, date_slice, greatest(loaded_at::DATE - last_day(date_slice), 0)::INT AS delay
    FROM base_facts
)
SELECT
    source, date_slice,
    count(*) AS fact_count,
    count(*) FILTER (delay > 3) AS late_count,
    late_count / fact_count AS late_share,
    list(delay ORDER BY delay)[(fact_count * 95 + 99) // 100] AS grace_days_95,
    list(delay ORDER BY delay)[(fact_count * 99 + 99) // 100] AS grace_days_99,
    max(delay) AS max_delay
FROM delays
GROUP BY source, date_slice
