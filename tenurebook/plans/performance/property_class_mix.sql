WITH agent_bands AS (
    SELECT
        date_slice, rieltor_id,
        coalesce(first(experience ORDER BY experience_ten_days DESC NULLS LAST), 'unknown') AS band
    FROM sales_agents
    GROUP BY ALL
),
cells AS (
    SELECT
        date_slice,
        coalesce(band, 'all') AS experience,
        coalesce(f.property_class, 'all') AS property_class,
        count(*) AS deal_count,
        count(DISTINCT rieltor_id) AS agent_count
    FROM base_facts AS f JOIN agent_bands USING (date_slice, rieltor_id)
    WHERE classed
    GROUP BY CUBE (date_slice, band, f.property_class)
    HAVING count(*) > 0
)
SELECT cells.*, cells.deal_count / total.deal_count AS class_share
FROM cells
JOIN cells AS total
    ON cells.date_slice IS NOT DISTINCT FROM total.date_slice
    AND cells.experience = total.experience AND total.property_class = 'all'
