SELECT country_noc AS result_country, bio_country,
    count(*) AS n_rows, count(DISTINCT athlete_id) AS n_athletes
FROM joined_rows
WHERE country_noc IS DISTINCT FROM bio_country
GROUP BY ALL
