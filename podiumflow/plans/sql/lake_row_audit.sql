WITH padded AS (
    SELECT *, list_resize(fields, if(table_name = 'athlete_bio', 8, 10)) AS spelling
    FROM landed_records
),
ranked AS (
    SELECT table_name, file_id,
        row_number() OVER (PARTITION BY spelling ORDER BY landed_at, file_id, line_no) AS copy_no,
        row_number() OVER (
            PARTITION BY [trim(lower(field), ' ') FOR field IN spelling]
            ORDER BY landed_at, file_id, line_no) AS cleaned_copy_no
    FROM padded
)
SELECT table_name, file_id,
    count(copy_no) AS n_records,
    count(*) FILTER (copy_no > 1) AS n_exact_repeats,
    count(*) FILTER (copy_no = 1 AND cleaned_copy_no > 1) AS n_respelled,
    count(*) FILTER (cleaned_copy_no = 1) AS n_kept
FROM (
    SELECT 'athlete_bio' AS table_name, file_id FROM bio_csv_lines
    UNION
    SELECT 'athlete_event_results', file_id FROM results_csv_lines
)
LEFT JOIN ranked USING (table_name, file_id)
GROUP BY ALL
