WITH records AS (
    SELECT *, len(fields)::INT AS n_fields,
        if(table_name = 'athlete_bio', 8, 10) AS n_columns,
        fields[if(table_name = 'athlete_bio', 1, 3)] AS id
    FROM landed_records
)
SELECT table_name, file_id, line_no, n_fields,
    CASE
        WHEN n_fields < n_columns THEN 'too_few_fields'
        WHEN n_fields > n_columns THEN 'too_many_fields'
        WHEN try_cast(id AS BIGINT) IS NULL OR id NOT SIMILAR TO ' *[+-]?\d+ *'
            THEN 'bad_athlete_id'
    END AS reason,
    line_text
FROM records
WHERE reason IS NOT NULL
