SELECT result_id, contest_id, athlete_id,
    trim(lower(sport), ' ') AS sport,
    trim(lower(event_name), ' ') AS event_name,
    trim(lower(medal), ' ') AS medal,
    trim(lower(country_noc), ' ') AS country_noc,
    trim(lower(place), ' ') AS place,
    verified, held_at,
    first(file_id ORDER BY landed_at, file_id) AS first_file_id
FROM landed_results
GROUP BY ALL
