SELECT athlete_id, sex, country_noc, height, weight, NULL::BIGINT AS change_id
FROM athlete_bio
ANTI JOIN last_changes USING (athlete_id)
UNION ALL
SELECT athlete_id, sex, country_noc, height, weight, change_id
FROM last_changes
WHERE change_kind = 'upsert'
