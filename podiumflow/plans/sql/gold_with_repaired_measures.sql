WITH read AS (
    SELECT athlete_id, sex,
        if(regexp_replace(height, '[0-9]+(\.[0-9]+)?', 'N', 'g') IN ('N-N', 'N, N', 'Ncm', 'N cm'),
            list_avg(regexp_extract_all(height, '[0-9]+(\.[0-9]+)?')::DOUBLE[]),
            try_cast(height AS DOUBLE)) AS height,
        if(regexp_replace(weight, '[0-9]+(\.[0-9]+)?', 'N', 'g') IN ('N-N', 'N, N', 'Nkg', 'N kg'),
            list_avg(regexp_extract_all(weight, '[0-9]+(\.[0-9]+)?')::DOUBLE[]),
            try_cast(weight AS DOUBLE)) AS weight
    FROM silver_bio
),
repaired AS (
    SELECT athlete_id, sex,
        [cm FOR cm IN [height, height * 100, height / 10] IF cm BETWEEN 100 AND 250][1] AS height,
        if(weight BETWEEN 25 AND 250, weight, NULL) AS weight
    FROM read
)
SELECT sport, medal, sex, country_noc,
    count(*) AS n_rows, count(height) AS n_height, count(weight) AS n_weight,
    avg(height) AS avg_height, avg(weight) AS avg_weight
FROM silver_results
JOIN repaired USING (athlete_id)
GROUP BY ALL
