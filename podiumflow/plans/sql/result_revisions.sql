WITH compared AS (
    SELECT arrived_at, well_formed,
        result = lag(result) OVER of_key AS unchanged,
        (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER of_key)) / 3.6e9 AS hours_later
    FROM (
        SELECT *,
            json_array(well_formed, result_id, contest_id, athlete_id, sport, event_name, medal,
                country_noc, place, "timestamp")::VARCHAR AS result
        FROM decoded_results
        WHERE msg_key IS NOT NULL
    )
    WINDOW of_key AS (PARTITION BY msg_key ORDER BY arrived_at, msg_partition, msg_offset)
)
SELECT date_trunc('month', timezone('UTC', arrived_at))::DATE AS arrival_month,
    CASE WHEN NOT well_formed THEN 'withdrawal' WHEN unchanged THEN 'resend' ELSE 'correction' END
        AS revision,
    count(*) AS n_messages,
    avg(hours_later) AS mean_hours_later,
    max(hours_later) AS max_hours_later
FROM compared
WHERE hours_later IS NOT NULL
GROUP BY ALL
