WITH starts AS (
    SELECT contest_id, athlete_id, sport, timezone('UTC', held_at)::DATE AS held_on,
        coalesce(medal IN ('gold', 'silver', 'bronze'), false) AS won
    FROM silver_results
),
builds AS (
    SELECT athlete_id, avg(height) AS height, avg(weight) AS weight
    FROM finite_bio
    GROUP BY athlete_id
    HAVING count(height) > 0 AND count(weight) > 0
),
fields AS (
    SELECT contest_id, athlete_id, height, weight, count(*) OVER rivals AS n_rivals,
        avg(height) OVER rivals AS rivals_height, avg(weight) OVER rivals AS rivals_weight
    FROM (SELECT DISTINCT contest_id, athlete_id FROM starts)
    JOIN builds USING (athlete_id)
    WINDOW rivals AS (
        PARTITION BY contest_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
),
form AS (
    SELECT DISTINCT athlete_id, held_on,
        count(*) OVER career AS career_starts,
        count(*) OVER recent AS recent_starts,
        count(*) FILTER (WHERE won) OVER recent AS recent_medals,
        (held_on - max(held_on) OVER career)::INT AS days_since_last
    FROM starts
    WHERE held_on IS NOT NULL
    WINDOW career AS (
        PARTITION BY athlete_id ORDER BY held_on
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    recent AS (
        PARTITION BY athlete_id ORDER BY held_on
        RANGE BETWEEN INTERVAL 730 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
entries AS (
    SELECT contest_id, athlete_id, first(sport ORDER BY held_on, sport) AS sport,
        min(held_on) AS held_on, bool_or(won) AS won
    FROM starts
    WHERE sport IS NOT NULL AND held_on IS NOT NULL
    GROUP BY contest_id, athlete_id
)
SELECT contest_id, athlete_id, sport, held_on, height, weight,
    n_rivals, rivals_height, rivals_weight,
    career_starts, recent_starts, recent_medals, days_since_last, won
FROM entries
JOIN fields USING (contest_id, athlete_id)
JOIN form USING (athlete_id, held_on)
