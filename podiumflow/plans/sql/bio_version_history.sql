WITH versions AS (
    SELECT DISTINCT athlete_id, sex, country_noc, height, weight, NULL::TIMESTAMPTZ AS valid_from
    FROM athlete_bio
    UNION ALL
    SELECT athlete_id, sex, country_noc, height, weight, changed_at
    FROM athlete_bio_changes
    QUALIFY row_number() OVER (PARTITION BY athlete_id, changed_at ORDER BY change_id DESC) = 1
        AND change_kind = 'upsert'
)
SELECT *, (
    SELECT min(changed_at)
    FROM athlete_bio_changes c
    WHERE c.athlete_id = v.athlete_id AND (valid_from IS NULL OR changed_at > valid_from)
) AS valid_to
FROM versions v
WHERE athlete_id IS NOT NULL
