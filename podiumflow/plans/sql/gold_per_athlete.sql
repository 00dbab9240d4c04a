SELECT sport, medal, sex, country_noc,
    count(*) AS n_athletes, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM (
    SELECT sport, medal, sex, country_noc, athlete_id, avg(height) AS height, avg(weight) AS weight
    FROM finite_rows
    GROUP BY ALL
)
GROUP BY ALL
