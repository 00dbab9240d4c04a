WITH messages AS (
    SELECT contest_id, arrived_at, trim(lower(medal), ' ') AS medal,
        arrived_at - INTERVAL 12 HOURS
            > lag(arrived_at) OVER (PARTITION BY contest_id ORDER BY arrived_at) AS breaks_silence
    FROM decoded_results
    WHERE contest_id IS NOT NULL
)
SELECT contest_id, min(arrived_at) AS opened_at, max(arrived_at) + INTERVAL 12 HOURS AS closed_at,
    count(*) AS n_messages,
    count(*) FILTER (WHERE medal = 'gold') AS n_gold,
    count(*) FILTER (WHERE medal = 'silver') AS n_silver,
    count(*) FILTER (WHERE medal = 'bronze') AS n_bronze,
    max(arrived_at) + INTERVAL 12 HOURS >= (SELECT max(arrived_at) FROM messages) AS is_open
FROM (
    SELECT *,
        count(*) FILTER (WHERE breaks_silence) OVER (PARTITION BY contest_id ORDER BY arrived_at)
            AS run_no
    FROM messages
)
GROUP BY contest_id, run_no
