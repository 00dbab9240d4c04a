SELECT athlete_id, sex, country_noc,
    try_cast(height AS DOUBLE) AS height, try_cast(weight AS DOUBLE) AS weight
FROM athlete_bio
WHERE try_cast(height AS DOUBLE) IS NOT NULL AND try_cast(weight AS DOUBLE) IS NOT NULL
