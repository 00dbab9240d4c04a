WITH headers AS (
    SELECT 'athlete_bio' AS table_name, string_split(line_text, ',') AS names
    FROM bio_csv_lines WHERE line_no = 1
    UNION
    SELECT 'athlete_event_results', string_split(line_text, ',')
    FROM results_csv_lines WHERE line_no = 1
),
cells AS (
    SELECT table_name, column_no::INT AS column_no, names[column_no] AS column_name,
        fields[column_no] AS cell
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM headers)
    LEFT JOIN landed_records USING (table_name)
)
SELECT table_name, column_no, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INT)) FILTER (cell SIMILAR TO ' *[+-]?\d+ *') THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO ' *[+-]?\d+ *') THEN 'bigint'
        WHEN count(try_cast(cell AS DOUBLE)) THEN 'double'
        WHEN count(try_cast(cell AS DATE)) FILTER (cell LIKE '____-__-__') THEN 'date'
        WHEN count(try_cast(cell AS TIMESTAMPTZ)) FILTER (cell LIKE '____-__-__T%') THEN 'timestamp'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY table_name, column_no, column_name
