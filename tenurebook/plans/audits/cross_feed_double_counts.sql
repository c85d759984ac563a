WITH credits AS (
    SELECT source, deal_id, rieltor_id, count(*) AS fact_count, min(date_slice) AS first_month
    FROM strict_facts
    GROUP BY ALL
)
SELECT
    deal_id, rieltor_id, l.fact_count AS local_rows, i.fact_count AS interregional_rows,
    l.first_month AS local_month, i.first_month AS interregional_month,
    l.first_month = i.first_month AS same_month
FROM credits AS l JOIN credits AS i USING (deal_id, rieltor_id)
WHERE l.source = 'local' AND i.source = 'interregional'
