SELECT batch_no, sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM (
    SELECT start, row_number() OVER (ORDER BY start) - 1 AS batch_no
    FROM (
        SELECT DISTINCT date_trunc('quarter', timezone('UTC', arrived_at)) AS start
        FROM result_messages
    )
)
JOIN live_rows ON date_trunc('quarter', timezone('UTC', arrived_at)) <= start
GROUP BY ALL
