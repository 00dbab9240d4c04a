SELECT athlete_id, sex, country_noc, height, weight,
    try_cast(height AS DOUBLE) AS height_value, try_cast(weight AS DOUBLE) AS weight_value
FROM athlete_bio
WHERE height_value IS NOT NULL AND weight_value IS NOT NULL
