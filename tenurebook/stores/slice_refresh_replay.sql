WITH last_calls AS (
    SELECT
        date_trunc('month', coalesce(p_date_slice, called_at::DATE) - 3)::DATE AS date_slice,
        max(called_at) AS refreshed_at
    FROM refresh_calls
    GROUP BY ALL
),
seen AS (
    SELECT date_slice, rieltor_id, refreshed_at, list(DISTINCT property_class) AS dealt_in
    FROM base_facts JOIN last_calls USING (date_slice)
    WHERE classed AND loaded_at <= refreshed_at
    GROUP BY ALL
)
SELECT
    slices.* REPLACE (
        'country_house' IN dealt_in AS country_house,
        'secondary_apartment' IN dealt_in AS secondary_apartment,
        'commercial' IN dealt_in AS commercial,
        'new_building' IN dealt_in AS new_building,
        'other_income' IN dealt_in AS other_income
    ),
    refreshed_at
FROM slices JOIN seen USING (date_slice, rieltor_id)
