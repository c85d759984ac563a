SELECT
    date_slice, city_name, experience,
    (row_number() OVER (league ORDER BY volume DESC, rieltor_id))::INT AS place,
    rieltor_id,
    volume AS deal_count,
    volume / sum(volume) OVER league AS group_share
FROM (SELECT DISTINCT date_slice, city_name, experience, rieltor_id, volume FROM seats WHERE active)
WHERE experience IS NOT NULL
WINDOW league AS (PARTITION BY date_slice, city_name, experience)
QUALIFY place <= 3
