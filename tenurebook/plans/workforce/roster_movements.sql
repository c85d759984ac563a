WITH earlier AS (
    SELECT (date_slice + INTERVAL 1 MONTH)::DATE AS date_slice, rieltor_id, home_city
    FROM agent_months
),
entries AS (
    SELECT
        date_slice, own.home_city AS city_name, true AS is_closing,
        other.rieltor_id IS NULL AS absent, own.home_city IS DISTINCT FROM other.home_city AS moved
    FROM agent_months AS own LEFT JOIN earlier AS other USING (date_slice, rieltor_id)
    UNION ALL
    SELECT
        date_slice, own.home_city, false,
        other.rieltor_id IS NULL, own.home_city IS DISTINCT FROM other.home_city
    FROM earlier AS own LEFT JOIN agent_months AS other USING (date_slice, rieltor_id)
)
SELECT
    date_slice, city_name,
    count(*) FILTER (NOT is_closing) AS opening,
    count(*) FILTER (is_closing AND absent) AS joiners,
    count(*) FILTER (is_closing AND NOT absent AND moved) AS moved_in,
    count(*) FILTER (NOT is_closing AND NOT absent AND moved) AS moved_out,
    count(*) FILTER (NOT is_closing AND absent) AS leavers,
    count(*) FILTER (is_closing) AS closing
FROM entries
WHERE date_slice > (SELECT min(date_slice) FROM agent_months)
  AND date_slice <= (SELECT max(date_slice) FROM agent_months)
GROUP BY ALL
