WITH resolved AS (
    SELECT
        *,
        coalesce(p_date_slice, called_at::DATE) AS as_of_date,
        (date_trunc('month', as_of_date) - to_months((day(as_of_date) <= 3)::INT))::DATE
            AS date_slice
    FROM refresh_calls
)
SELECT
    call_id, as_of_date, date_slice,
    (date_slice + INTERVAL 1 MONTH)::DATE AS slice_end,
    row_number() OVER (PARTITION BY date_slice ORDER BY called_at DESC, call_id DESC) = 1
        AS is_final
FROM resolved
