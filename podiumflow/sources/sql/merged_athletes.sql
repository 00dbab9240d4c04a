WITH RECURSIVE links AS (
    SELECT athlete_id, merged_into
    FROM last_changes
    WHERE change_kind = 'delete' AND merged_into IS NOT NULL
),
resolved AS (
    SELECT athlete_id, merged_into AS surviving_id, 1 AS n_links
    FROM links
    WHERE merged_into NOT IN (SELECT athlete_id FROM links)
    UNION ALL
    SELECT links.athlete_id, surviving_id, n_links + 1
    FROM resolved
    JOIN links ON links.merged_into = resolved.athlete_id
)
SELECT athlete_id, surviving_id, n_links, surviving_id IS NULL AS reaches_loop
FROM links
LEFT JOIN resolved USING (athlete_id)
