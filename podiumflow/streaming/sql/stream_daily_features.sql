SELECT timezone('UTC', event_time)::DATE AS event_day, sport, medal, sex,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM live_rows
WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 86400e6
GROUP BY ALL
