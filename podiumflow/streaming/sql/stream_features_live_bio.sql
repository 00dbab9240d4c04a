WITH messages AS (
    SELECT athlete_id, sport, medal, date_trunc('quarter', timezone('UTC', arrived_at)) AS start
    FROM decoded_results
),
applied AS (
    SELECT *
    FROM (SELECT DISTINCT start FROM messages)
    JOIN athlete_bio_changes ON timezone('UTC', changed_at) < start
    QUALIFY row_number() OVER (
        PARTITION BY start, athlete_id ORDER BY changed_at DESC, change_id DESC) = 1
),
matched AS (
    SELECT sport, medal, sex, country_noc, height, weight
    FROM messages
    JOIN applied USING (start, athlete_id)
    WHERE change_kind = 'upsert'
    UNION ALL
    SELECT sport, medal, sex, country_noc, height, weight
    FROM messages
    ANTI JOIN applied USING (start, athlete_id)
    JOIN athlete_bio USING (athlete_id)
)
SELECT sport, medal, sex, country_noc, count(*) AS n_rows,
    avg(try_cast(height AS DOUBLE)) AS avg_height, avg(try_cast(weight AS DOUBLE)) AS avg_weight
FROM matched
WHERE try_cast(height AS DOUBLE) IS NOT NULL AND try_cast(weight AS DOUBLE) IS NOT NULL
GROUP BY ALL
