SELECT DISTINCT result_id, contest_id, athlete_id,
    trim(lower(sport), ' ') AS sport,
    trim(lower(event_name), ' ') AS event_name,
    trim(lower(medal), ' ') AS medal,
    trim(lower(country_noc), ' ') AS country_noc,
    place, NULL::BOOLEAN AS verified, event_time AS held_at
FROM standing_messages
JOIN decoded_results USING (msg_partition, msg_offset)
WHERE well_formed
