SELECT sport, medal, sex, r.country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM (
    SELECT DISTINCT result_id, athlete_id, trim(lower(sport), ' ') AS sport,
        trim(lower(medal), ' ') AS medal, trim(lower(country_noc), ' ') AS country_noc
    FROM decoded_results
) r
JOIN numeric_bio USING (athlete_id)
GROUP BY ALL
