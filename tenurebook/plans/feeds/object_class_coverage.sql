SELECT
    source, object_class,
    if(object_class IS NULL, NULL, bool_or(country_house)) AS country_house,
    if(object_class IS NULL, NULL, bool_or(secondary_apartment)) AS secondary_apartment,
    if(object_class IS NULL, NULL, bool_or(commercial)) AS commercial,
    if(object_class IS NULL, NULL, bool_or(new_building)) AS new_building,
    if(object_class IS NULL, NULL, bool_or(other_income)) AS other_income,
    bool_or(classed) AS kept,
    count(*) AS fact_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS source_share,
    min(date_slice) AS first_month,
    max(date_slice) AS last_month
FROM base_facts
GROUP BY source, object_class
