WITH columns AS (
    SELECT 'athlete_bio' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE athlete_bio)
    UNION ALL
    SELECT 'athlete_event_results', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE athlete_event_results)
),
cells AS (
    SELECT 'athlete_bio' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM athlete_bio)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'athlete_event_results', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM athlete_event_results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(cells.column_name) AS n_rows,
    n_rows - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS n_blank,
    if(is_text, count(*) FILTER (trim(lower(cell), ' ') != cell), NULL) AS n_changed,
    if(is_text, max(length(cell))::INT, NULL) AS max_length
FROM columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
