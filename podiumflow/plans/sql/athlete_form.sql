WITH days AS (
    SELECT athlete_id, timezone('UTC', held_at)::DATE AS held_on, count(*) AS starts,
        count(*) FILTER (medal IN ('gold', 'silver', 'bronze')) AS medals
    FROM silver_results
    WHERE athlete_id IS NOT NULL AND held_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.athlete_id, d.held_on,
    coalesce(sum(e.starts), 0)::BIGINT AS career_starts,
    coalesce(sum(e.starts) FILTER (d.held_on - e.held_on <= 730), 0)::BIGINT AS recent_starts,
    coalesce(sum(e.medals) FILTER (d.held_on - e.held_on <= 730), 0)::BIGINT AS recent_medals,
    (d.held_on - max(e.held_on))::INT AS days_since_last
FROM days d
LEFT JOIN days e ON e.athlete_id = d.athlete_id AND e.held_on < d.held_on
GROUP BY d.athlete_id, d.held_on
