WITH field AS (
    SELECT DISTINCT contest_id, athlete_id, height, weight
    FROM silver_results
    JOIN (
        SELECT athlete_id, avg(height) AS height, avg(weight) AS weight FROM finite_bio GROUP BY ALL
    ) USING (athlete_id)
    WHERE contest_id IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
)
SELECT own.*, count(rival.athlete_id) AS n_rivals,
    avg(rival.height) AS rivals_height, avg(rival.weight) AS rivals_weight
FROM field own
LEFT JOIN field rival ON rival.contest_id = own.contest_id AND rival.athlete_id != own.athlete_id
GROUP BY ALL
