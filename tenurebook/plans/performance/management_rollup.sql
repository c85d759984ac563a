WITH members AS (
    SELECT
        date_slice,
        ['msd', 'hsd', 'hrm', 'company'][bit_count(grouping(hrm_id, hsd_id, msd_id)) + 1] AS level,
        hrm_id, hsd_id, msd_id,
        bool_or(experience_ten_days BETWEEN 0 AND 3) AS newcomer,
        max(volume) AS deals
    FROM seats
    GROUP BY date_slice, rieltor_id, ROLLUP (hrm_id, hsd_id, msd_id)
)
SELECT
    date_slice, level, hrm_id, hsd_id, msd_id,
    count(*) AS roster_agents,
    count(*) FILTER (newcomer) AS newcomers,
    count(*) FILTER (deals > 0) AS active_agents,
    sum(deals)::BIGINT AS deal_count,
    avg((deals > 0)::INT) AS active_share
FROM members
GROUP BY ALL
