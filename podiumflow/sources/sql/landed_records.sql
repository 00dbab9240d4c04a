SELECT table_name, file_id, line_no, landed_at, line_text,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
    ] AS fields
FROM (
    SELECT 'athlete_bio' AS table_name, * FROM bio_csv_lines
    UNION ALL BY NAME
    SELECT 'athlete_event_results' AS table_name, * FROM results_csv_lines
)
WHERE line_no > 1 AND trim(line_text) != ''
