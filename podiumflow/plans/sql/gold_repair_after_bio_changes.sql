WITH records AS (
    SELECT *, true AS in_old, athlete_id NOT IN (SELECT athlete_id FROM last_changes) AS in_new
    FROM numeric_bio
    UNION ALL
    SELECT athlete_id, trim(lower(sex), ' '), country_noc,
        try_cast(height AS DOUBLE), try_cast(weight AS DOUBLE), false, true
    FROM last_changes
    WHERE change_kind = 'upsert'
)
SELECT sport, medal, sex, r.country_noc,
    CASE WHEN NOT bool_or(in_old) THEN 'insert' WHEN bool_or(in_new) THEN 'update' ELSE 'delete' END
        AS action,
    count(*) FILTER (in_new) AS n_rows,
    avg(height) FILTER (in_new) AS avg_height,
    avg(weight) FILTER (in_new) AS avg_weight
FROM silver_results r
JOIN records USING (athlete_id)
GROUP BY sport, medal, sex, r.country_noc
HAVING bool_or(in_old != in_new)
