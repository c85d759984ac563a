SELECT
    date_slice, city_name,
    sum(strict_volume)::BIGINT AS deals_strict,
    sum(pattern_volume)::BIGINT AS deals_pattern,
    sum(volume)::BIGINT AS deals_base,
    count(*) FILTER (strict_volume > 0) AS agents_strict,
    count(*) FILTER (pattern_volume > 0) AS agents_pattern,
    count(*) FILTER (volume > 0) AS agents_base
FROM (
    SELECT DISTINCT date_slice, city_name, rieltor_id, strict_volume, pattern_volume, volume
    FROM seats
)
GROUP BY ALL
