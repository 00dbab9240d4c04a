SELECT athlete_id, sex, country_noc,
    try_cast(height AS DOUBLE) AS height, try_cast(weight AS DOUBLE) AS weight
FROM silver_bio
