SELECT
    date_slice, rieltor_id,
    count(*) AS row_count,
    count(DISTINCT a) AS variant_count,
    count(DISTINCT city_name) AS city_count,
    coalesce(max(strict_deals), 0) AS deal_count,
    (row_count - 1) * deal_count AS surplus_rows
FROM sales_agents AS a LEFT JOIN volumes USING (date_slice, rieltor_id)
GROUP BY date_slice, rieltor_id
HAVING row_count > 1
