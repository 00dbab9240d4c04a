SELECT *
FROM athlete_bio_changes
WHERE athlete_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY changed_at DESC, change_id DESC) = 1
