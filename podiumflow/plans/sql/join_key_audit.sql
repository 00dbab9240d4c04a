SELECT athlete_id,
    CASE WHEN athlete_id IS NULL THEN 'no_id' WHEN n_bio_rows = 0 THEN 'unmatched'
        ELSE 'multiplied' END AS problem,
    n_results, n_bio_rows, n_results * (n_bio_rows - 1) AS row_change
FROM (
    SELECT athlete_id, count(*) AS n_results,
        (SELECT count(*) FROM silver_bio b WHERE b.athlete_id = r.athlete_id) AS n_bio_rows
    FROM silver_results r
    GROUP BY athlete_id
)
WHERE n_bio_rows != 1
