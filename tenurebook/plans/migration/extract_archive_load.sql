SELECT
    file_id, line_no, kind, verdict,
    if(verdict = 'ok', COLUMNS('^(city_name|experience_.*|sum|date_slice)$'), NULL) AS '\0'
FROM archive_lines
