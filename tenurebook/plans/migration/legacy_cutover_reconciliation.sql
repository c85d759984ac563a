WITH sightings AS (
    SELECT deal_id, rieltor_id, day, true AS is_legacy
    FROM legacy_deals JOIN readable_dates ON date_deal_fin = written
    UNION ALL
    SELECT deal_id, rieltor_id, deal_date::DATE, false FROM feed_rows
),
earliest AS (
    SELECT
        deal_id, rieltor_id,
        min(day) FILTER (is_legacy) AS legacy_date, min(day) FILTER (NOT is_legacy) AS feed_date
    FROM sightings
    WHERE deal_id IS NOT NULL AND rieltor_id IS NOT NULL
      AND day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN feed_date IS NULL THEN 'legacy_only'
        WHEN legacy_date IS NULL THEN 'current_only'
        WHEN month(legacy_date) <> month(feed_date) THEN 'month_differs'
        ELSE 'day_differs'
    END AS finding
FROM earliest
WHERE legacy_date IS DISTINCT FROM feed_date
