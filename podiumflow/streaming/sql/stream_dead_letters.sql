SELECT msg_partition, msg_offset, athlete_id,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN athlete_id IS NULL THEN 'no_athlete_id'
        WHEN athlete_id IN (SELECT athlete_id FROM athlete_bio) THEN 'bad_measures'
        ELSE 'unknown_athlete'
    END AS reason
FROM decoded_results
ANTI JOIN measured_athletes USING (athlete_id)
