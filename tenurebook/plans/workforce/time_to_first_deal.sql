WITH newcomers AS (
    SELECT
        bool_or(active) AS dealt,
        date_diff(
            'month', min(date_slice), if(dealt, min(date_slice) FILTER (active), max(date_slice))
        )::INT AS months_since
    FROM agent_months
    GROUP BY rieltor_id
    HAVING min(date_slice) > (SELECT min(date_slice) FROM agent_months)
),
steps AS (
    SELECT
        months_since,
        (SELECT count(*) FROM newcomers WHERE months_since >= n.months_since) AS at_risk,
        count(*) FILTER (dealt) AS first_deals,
        count(*) FILTER (NOT dealt) AS censored
    FROM newcomers AS n
    GROUP BY months_since
)
SELECT *, product(1 - first_deals / at_risk) OVER (ORDER BY months_since) AS share_waiting
FROM steps
