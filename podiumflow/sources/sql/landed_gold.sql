WITH cleaned AS (
    SELECT table_name,
        [
            trim(lower(field), ' ')
            FOR field IN list_resize(fields, if(table_name = 'athlete_bio', 8, 10))
        ] AS f,
        min(timezone('UTC', landed_at))::DATE AS load_day
    FROM landed_records
    GROUP BY 1, 2
)
SELECT r.f[4] AS sport, r.f[6] AS medal, b.f[3] AS sex, r.f[7] AS country_noc,
    count(*) AS n_rows,
    avg(try_cast(b.f[6] AS DOUBLE)) AS avg_height,
    avg(try_cast(b.f[7] AS DOUBLE)) AS avg_weight,
    max(r.load_day) AS last_load
FROM cleaned r
JOIN cleaned b ON try_cast(r.f[3] AS BIGINT) = try_cast(b.f[1] AS BIGINT)
WHERE r.table_name = 'athlete_event_results' AND b.table_name = 'athlete_bio'
GROUP BY ALL
