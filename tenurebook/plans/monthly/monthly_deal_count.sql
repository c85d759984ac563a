SELECT date_slice, count(source) AS deal_count
FROM closed LEFT JOIN strict_facts USING (date_slice)
GROUP BY ALL
