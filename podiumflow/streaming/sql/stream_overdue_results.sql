WITH last_entries AS (
    SELECT contest_id, athlete_id, arg_max(scratched, entry_id) AS scratched,
        arg_max(starts_at, entry_id) + INTERVAL 24 HOURS AS due_at
    FROM start_lists
    WHERE contest_id IS NOT NULL AND athlete_id IS NOT NULL
    GROUP BY ALL
), arrivals AS (
    SELECT contest_id, athlete_id, min(arrived_at) AS first_arrived_at
    FROM decoded_results
    GROUP BY ALL
)
SELECT contest_id, athlete_id, due_at, first_arrived_at
FROM last_entries
LEFT JOIN arrivals USING (contest_id, athlete_id)
WHERE NOT scratched
    AND (first_arrived_at IS NULL OR first_arrived_at > due_at)
    AND due_at < (SELECT max(arrived_at) FROM result_messages)
