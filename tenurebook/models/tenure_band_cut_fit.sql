WITH totals AS (
    SELECT
        measure, tenure,
        sum(count(*)) OVER so_far AS n, sum(count(*) FILTER (volume > 0)) OVER so_far AS s,
        sum(count(*)) OVER whole AS all_n, sum(count(*) FILTER (volume > 0)) OVER whole AS all_s
    FROM tenure_cases
    GROUP BY measure, tenure
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY tenure)
),
-- The squared error of n outcomes, of which s are 1, is s - s * s / n.
cuts AS (
    SELECT a.measure, a.tenure AS first_cut, b.tenure AS second_cut
    FROM totals AS a JOIN totals AS b ON a.measure = b.measure AND a.tenure < b.tenure
    WHERE b.n < b.all_n
    QUALIFY 1 = row_number() OVER (
        PARTITION BY a.measure
        ORDER BY
            (b.all_s - a.s ** 2 / a.n - (b.s - a.s) ** 2 / (b.n - a.n)
                - (b.all_s - b.s) ** 2 / (b.all_n - b.n))::DECIMAL(18, 8),
            first_cut, second_cut
    )
)
SELECT
    measure,
    1 + (tenure > first_cut)::INT + (tenure > second_cut)::INT AS band_no,
    min(tenure) AS min_tenure,
    max(tenure) AS max_tenure,
    count(*) AS case_count,
    avg((volume > 0)::INT) AS active_share
FROM tenure_cases JOIN cuts USING (measure)
GROUP BY measure, band_no
