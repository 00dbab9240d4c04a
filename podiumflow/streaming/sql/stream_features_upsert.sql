SELECT sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight,
    max(arrived_at) AS last_arrived_at
FROM live_rows
GROUP BY ALL
