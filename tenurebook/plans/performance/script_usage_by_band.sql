SELECT
    date_slice, source, experience,
    count(*) FILTER (scripts_indicator) AS scripted,
    count(*) FILTER (NOT scripts_indicator) AS unscripted,
    count(*) FILTER (scripts_indicator IS NULL) AS unmarked,
    scripted / nullif(scripted + unscripted, 0) AS scripted_share,
    count(DISTINCT rieltor_id) FILTER (scripts_indicator) AS scripted_agents
FROM pairs
WHERE rule_strict
GROUP BY date_slice, source, experience
