SELECT * EXCLUDE (arrived_at, event_time)
FROM live_rows
