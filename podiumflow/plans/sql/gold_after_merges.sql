WITH records AS (
    SELECT athlete_id, sex, height, weight
    FROM numeric_bio
    ANTI JOIN last_changes USING (athlete_id)
    UNION ALL
    SELECT athlete_id, trim(lower(sex), ' '), try_cast(height AS DOUBLE), try_cast(weight AS DOUBLE)
    FROM last_changes
    WHERE change_kind = 'upsert'
)
SELECT sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM silver_results r
LEFT JOIN merged_athletes m ON m.athlete_id = r.athlete_id
JOIN records ON records.athlete_id = coalesce(surviving_id, r.athlete_id)
GROUP BY ALL
