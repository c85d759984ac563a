SELECT
    city_name, hsd_name, msd_name, rieltor_name, rieltor_id,
    sum(COLUMNS('.*experience.*'))::BIGINT AS '\0'
FROM summary_parts
WHERE rule_strict
GROUP BY ALL
