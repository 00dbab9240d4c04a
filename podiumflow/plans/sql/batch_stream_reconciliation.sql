WITH both_sides AS (
    SELECT true AS batch, sport, medal, sex, country_noc, height, weight
    FROM joined_rows
    UNION ALL
    SELECT false, trim(lower(sport), ' '), trim(lower(medal), ' '), trim(lower(sex), ' '),
        trim(lower(b.country_noc), ' '), height, weight
    FROM athlete_event_results
    JOIN measured_athletes b USING (athlete_id)
)
SELECT sport, medal, sex, country_noc,
    CASE WHEN bool_and(batch) THEN 'batch' WHEN bool_or(batch) THEN 'both' ELSE 'stream' END
        AS found_in,
    count(*) FILTER (batch) AS batch_rows,
    count(*) FILTER (NOT batch) AS stream_rows,
    avg(height) FILTER (batch) AS batch_height,
    avg(height) FILTER (NOT batch) AS stream_height,
    avg(weight) FILTER (batch) AS batch_weight,
    avg(weight) FILTER (NOT batch) AS stream_weight
FROM both_sides
GROUP BY sport, medal, sex, country_noc
