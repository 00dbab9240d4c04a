WITH dated AS (
    SELECT msg_partition, msg_offset, m.athlete_id, sport, medal, c AS change
    FROM decoded_results m
    LEFT JOIN athlete_bio_changes c ON c.athlete_id = m.athlete_id AND changed_at <= arrived_at
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset ORDER BY changed_at DESC, change_id DESC) = 1
),
matched AS (
    SELECT * EXCLUDE (change),
        change.sex, change.country_noc, change.height, change.weight, change.change_id
    FROM dated
    WHERE change.change_kind = 'upsert'
    UNION ALL
    SELECT dated.* EXCLUDE (change), sex, country_noc, height, weight, NULL
    FROM dated
    JOIN athlete_bio USING (athlete_id)
    WHERE change.change_id IS NULL
)
SELECT * REPLACE (
    if(isfinite(try_cast(height AS DOUBLE)), try_cast(height AS DOUBLE), NULL) AS height,
    if(isfinite(try_cast(weight AS DOUBLE)), try_cast(weight AS DOUBLE), NULL) AS weight)
FROM matched
