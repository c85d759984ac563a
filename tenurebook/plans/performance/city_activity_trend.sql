WITH counts AS (
    SELECT city_name, date_slice, count(*) AS deals
    FROM strict_facts SEMI JOIN history USING (date_slice)
    GROUP BY ALL
),
series AS (
    SELECT city_name, date_slice, sum(deals)::BIGINT AS deal_count
    FROM (
        FROM counts
        UNION ALL
        SELECT DISTINCT city_name, unnest((SELECT list(date_slice) FROM history)), 0 FROM counts
    )
    GROUP BY ALL
)
SELECT
    *,
    deal_count - lag(deal_count) OVER city AS month_change,
    deal_count / nullif(lag(deal_count, 12) OVER city, 0) AS year_ratio,
    if(row_number() OVER city > 2, avg(deal_count) OVER (city ROWS 2 PRECEDING), NULL)
        AS moving_mean,
    (sum(deal_count) OVER (PARTITION BY city_name, year(date_slice) ORDER BY date_slice))::BIGINT
        AS year_to_date
FROM series
WINDOW city AS (PARTITION BY city_name ORDER BY date_slice)
