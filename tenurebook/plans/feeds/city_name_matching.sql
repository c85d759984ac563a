WITH spellings AS (
    SELECT city_name, count(*) AS row_count
    FROM (
        SELECT city_name FROM employees
        UNION ALL SELECT city_name FROM feed_rows
        UNION ALL SELECT city_name FROM deposits
    )
    WHERE city_name IS NOT NULL
    GROUP BY ALL
),
cleaned AS (
    SELECT
        city_name,
        regexp_replace(
            trim(replace(lower(nfc_normalize(city_name)), chr(160), ' '), ' '), '^г\. ', ''
        ) AS text
    FROM (SELECT city_name FROM spellings UNION SELECT city_name FROM cities)
),
-- DuckDB counts edits in bytes, so each pair's letters are first replaced by one-byte ones.
compared AS (
    SELECT
        s.city_name, listed.city_id, s.city_name = listed.city_name AS is_exact,
        array_to_string(list_distinct(string_split(s.text || listed.text, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes,
        levenshtein(translate(s.text, letters, codes), translate(listed.text, letters, codes))::INT
            AS distance
    FROM cleaned AS s
    JOIN (SELECT * FROM cities JOIN cleaned USING (city_name)) AS listed
        ON length(listed.text) BETWEEN length(s.text) - 2 AND length(s.text) + 2
),
closest AS (
    SELECT * FROM compared
    WHERE distance <= 2
    QUALIFY 1 = row_number() OVER (PARTITION BY city_name ORDER BY is_exact DESC, distance, city_id)
)
SELECT
    city_name, row_count,
    CASE
        WHEN is_exact THEN 'exact'
        WHEN distance = 0 THEN 'cleaned'
        WHEN distance > 0 THEN 'near'
        ELSE 'none'
    END AS match_kind,
    city_id, distance
FROM spellings LEFT JOIN closest USING (city_name)
