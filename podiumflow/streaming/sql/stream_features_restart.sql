SELECT run_no, sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM (VALUES (1), (2)) runs (run_no)
JOIN live_rows ON run_no = 2 OR arrived_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY ALL
