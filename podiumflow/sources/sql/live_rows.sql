SELECT msg_partition, msg_offset, arrived_at, event_time, athlete_id, sport, medal,
    b.sex, b.country_noc, b.height, b.weight
FROM decoded_results
JOIN measured_athletes b USING (athlete_id)
