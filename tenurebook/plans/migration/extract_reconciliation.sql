SELECT
    w.kind, date_slice, city_name,
    CASE
        WHEN r.sum IS NULL THEN 'no_roster'
        WHEN w.sum > r.sum THEN 'total_exceeds'
        WHEN w.experience_0_3 > r.experience_0_3 OR w.experience_3_6 > r.experience_3_6
            OR w.experience_6_plus > r.experience_6_plus THEN 'band_exceeds'
    END AS finding,
    w.sum AS agent_count,
    r.sum AS roster_count
FROM archive_winners AS w
LEFT JOIN (SELECT * FROM archive_winners WHERE kind = 'roster') AS r USING (date_slice, city_name)
WHERE w.kind <> 'roster' AND finding IS NOT NULL
