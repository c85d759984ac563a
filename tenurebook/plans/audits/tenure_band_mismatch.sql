SELECT
    date_slice, experience, old_experience,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY date_slice) AS month_share,
    avg(experience_ten_days::BIGINT - old_experience_ten_days) AS mean_gap,
    max(abs(experience_ten_days::BIGINT - old_experience_ten_days)) AS max_abs_gap
FROM sales_agents
GROUP BY date_slice, experience, old_experience
