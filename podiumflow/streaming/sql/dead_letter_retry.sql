SELECT msg_partition, msg_offset,
    if(athlete_id IN (SELECT athlete_id FROM athlete_bio), 'bad_measures', 'unknown_athlete')
        AS reason,
    athlete_id, sport, medal, c.sex, c.country_noc,
    try_cast(c.height AS DOUBLE) AS height, try_cast(c.weight AS DOUBLE) AS weight
FROM decoded_results
ANTI JOIN measured_athletes USING (athlete_id)
JOIN last_changes c USING (athlete_id)
WHERE change_kind = 'upsert'
    AND try_cast(c.height AS DOUBLE) IS NOT NULL AND try_cast(c.weight AS DOUBLE) IS NOT NULL
