WITH RECURSIVE links AS (
    SELECT DISTINCT date_slice, a.rieltor_id, b.rieltor_id AS partner
    FROM local_facts AS a JOIN local_facts AS b USING (date_slice, deal_id)
    WHERE a.rieltor_id <> b.rieltor_id
),
partners AS (
    SELECT date_slice, rieltor_id, count(*) AS partner_count, min(partner) AS least_partner
    FROM links
    GROUP BY ALL
),
-- Everyone who can be reached from an agent whose id is below all their partners'.
reached AS (
    SELECT date_slice, rieltor_id, rieltor_id AS origin
    FROM partners
    WHERE rieltor_id < least_partner
    UNION
    SELECT date_slice, partner, origin
    FROM reached JOIN links USING (date_slice, rieltor_id)
    WHERE partner > origin
)
SELECT
    date_slice, rieltor_id,
    min(origin) AS network_id,
    count(*) OVER (PARTITION BY date_slice, min(origin)) AS network_size,
    partner_count
FROM reached JOIN partners USING (date_slice, rieltor_id)
GROUP BY date_slice, rieltor_id, partner_count
