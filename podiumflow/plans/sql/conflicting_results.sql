SELECT result_id, count(*) AS n_versions,
    concat_ws(',',
        if(count(DISTINCT [contest_id]) > 1, 'contest_id', NULL),
        if(count(DISTINCT [athlete_id]) > 1, 'athlete_id', NULL),
        if(count(DISTINCT [sport]) > 1, 'sport', NULL),
        if(count(DISTINCT [event_name]) > 1, 'event_name', NULL),
        if(count(DISTINCT [medal]) > 1, 'medal', NULL),
        if(count(DISTINCT [country_noc]) > 1, 'country_noc', NULL),
        if(count(DISTINCT [place]) > 1, 'place', NULL),
        if(count(DISTINCT [verified]) > 1, 'verified', NULL),
        if(count(DISTINCT [held_at]) > 1, 'held_at', NULL)
    ) AS differing_columns
FROM silver_results
WHERE result_id IS NOT NULL
GROUP BY result_id
HAVING count(*) > 1
