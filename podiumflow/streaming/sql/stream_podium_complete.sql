WITH firsts AS (
    SELECT contest_id, athlete_id, arrived_at, trim(lower(medal), ' ') AS prize
    FROM decoded_results
    WHERE contest_id IS NOT NULL AND prize IN ('gold', 'silver', 'bronze')
    QUALIFY row_number() OVER (
        PARTITION BY contest_id, prize ORDER BY arrived_at, msg_partition, msg_offset) = 1
)
SELECT contest_id,
    max(athlete_id) FILTER (prize = 'gold') AS gold_athlete,
    max(athlete_id) FILTER (prize = 'silver') AS silver_athlete,
    max(athlete_id) FILTER (prize = 'bronze') AS bronze_athlete,
    max(arrived_at) AS completed_at
FROM firsts
GROUP BY contest_id
HAVING count(*) = 3
