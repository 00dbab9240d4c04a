SELECT grouping(sport, medal, sex, country_noc)::INT AS left_out, sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM finite_rows
GROUP BY CUBE (sport, medal, sex, country_noc)
HAVING count(*) > 0
