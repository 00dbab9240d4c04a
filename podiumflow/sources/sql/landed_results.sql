SELECT
    try_cast(fields[1] AS BIGINT) AS result_id,
    try_cast(fields[2] AS BIGINT) AS contest_id,
    try_cast(fields[3] AS BIGINT) AS athlete_id,
    fields[4] AS sport,
    fields[5] AS event_name,
    fields[6] AS medal,
    fields[7] AS country_noc,
    fields[8] AS place,
    CASE lower(fields[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
    try_cast(fields[10] AS TIMESTAMPTZ) AS held_at,
    file_id,
    landed_at
FROM landed_records
WHERE table_name = 'athlete_event_results'
