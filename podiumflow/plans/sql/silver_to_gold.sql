-- Every column but the calculation time.
SELECT sport, medal, sex, country_noc, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM joined_rows
GROUP BY ALL
