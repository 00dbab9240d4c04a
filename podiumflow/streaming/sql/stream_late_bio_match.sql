SELECT DISTINCT msg_partition, msg_offset, change_id, athlete_id, sport, medal,
    c.sex, c.country_noc, c.height, c.weight
FROM decoded_results
ANTI JOIN athlete_bio USING (athlete_id)
JOIN athlete_bio_changes c USING (athlete_id)
WHERE change_kind = 'upsert'
    AND epoch_us(changed_at) - epoch_us(arrived_at) BETWEEN 0 AND 30 * 86400e6
