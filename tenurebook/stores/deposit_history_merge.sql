WITH candidates AS (
    SELECT
        deposit_id, rieltor_id, date_deposit, city_name, deposit_status, 'current' AS origin,
        loaded_at
    FROM deposits
    UNION ALL
    SELECT deposit_id, rieltor_id, day, city_name, status_deposit, 'legacy', NULL
    FROM legacy_deposits JOIN readable_dates ON date_deposit = written
)
SELECT * EXCLUDE (loaded_at), count(DISTINCT origin) OVER (PARTITION BY deposit_id) = 2 AS in_both
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY deposit_id
    ORDER BY
        origin, loaded_at DESC, date_deposit DESC NULLS LAST, deposit_status DESC NULLS LAST,
        rieltor_id DESC NULLS LAST, city_name DESC NULLS LAST
)
