SELECT sport, medal, sex, country_noc,
    count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM standing_messages
JOIN live_rows USING (msg_partition, msg_offset)
GROUP BY ALL
