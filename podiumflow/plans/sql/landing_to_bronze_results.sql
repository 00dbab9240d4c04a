SELECT * EXCLUDE (file_id, landed_at)
FROM landed_results
