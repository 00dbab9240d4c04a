SELECT held_year, sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight,
    if(held_year = 2020, 2, 1) AS run_no
FROM joined_rows
GROUP BY ALL
