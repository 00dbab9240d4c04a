SELECT result_id, athlete_id, sport, sex, country_noc, held_year, height, weight,
    coalesce(medal IN ('gold', 'silver', 'bronze'), false) AS won
FROM finite_rows
WHERE sport IS NOT NULL AND held_year IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
