SELECT try_cast(fields[1] AS BIGINT) AS athlete_id, fields[2] AS full_name, fields[3] AS sex,
    try_cast(fields[4] AS DATE) AS born, fields[5] AS country_noc, fields[6] AS height,
    fields[7] AS weight, fields[8] AS description
FROM landed_records
WHERE table_name = 'athlete_bio'
