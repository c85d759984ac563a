SELECT city_name, hsd_name, msd_name, rieltor_name, sum(COLUMNS('.*experience.*'))::BIGINT AS '\0'
FROM summary_parts
GROUP BY ALL
