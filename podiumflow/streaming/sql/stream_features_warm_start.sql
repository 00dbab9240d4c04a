SELECT sport, medal, sex, country_noc,
    count(*) FILTER (NOT live) AS n_history, count(*) FILTER (live) AS n_live,
    avg(height) AS avg_height, avg(weight) AS avg_weight
FROM (
    SELECT athlete_id, sport, medal, false AS live FROM athlete_event_results
    UNION ALL
    SELECT athlete_id, sport, medal, true FROM decoded_results
)
JOIN measured_athletes USING (athlete_id)
GROUP BY ALL
