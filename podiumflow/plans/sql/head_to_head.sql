WITH places AS (
    SELECT contest_id, athlete_id, min(place) AS place
    FROM athlete_event_results
    WHERE place IS NOT NULL
    GROUP BY ALL
)
SELECT a.athlete_id AS athlete_a, b.athlete_id AS athlete_b,
    count(*) AS n_meetings,
    count(*) FILTER (a.place < b.place) AS wins_a,
    count(*) FILTER (a.place > b.place) AS wins_b,
    count(*) FILTER (a.place = b.place) AS n_ties
FROM places a
JOIN places b ON a.contest_id = b.contest_id AND a.athlete_id < b.athlete_id
GROUP BY ALL
HAVING count(*) >= 2
