SELECT DISTINCT
    athlete_id,
    trim(lower(full_name), ' ') AS full_name,
    trim(lower(sex), ' ') AS sex,
    born,
    trim(lower(country_noc), ' ') AS country_noc,
    trim(lower(height), ' ') AS height,
    trim(lower(weight), ' ') AS weight,
    trim(lower(description), ' ') AS description
FROM athlete_bio
