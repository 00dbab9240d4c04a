WITH starts AS (
    SELECT false AS is_live, athlete_id, sport, country_noc FROM silver_results
    UNION ALL
    SELECT true, athlete_id, trim(lower(sport), ' '), trim(lower(country_noc), ' ')
    FROM decoded_results
),
inputs AS (
    SELECT is_live, sport,
        unnest(['country_noc', 'sex', 'height', 'weight']) AS feature,
        unnest([
            starts.country_noc,
            sex,
            floor(least(greatest(height, -1), 300) / 5)::INT::VARCHAR,
            floor(least(greatest(weight, -1), 300) / 5)::INT::VARCHAR
        ]) AS band
    FROM starts
    JOIN finite_bio USING (athlete_id)
    WHERE sport IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
),
bands AS (
    SELECT sport, feature, band,
        count(*) FILTER (WHERE NOT is_live) AS stored, count(*) FILTER (WHERE is_live) AS live
    FROM inputs
    GROUP BY ALL
),
shares AS (
    SELECT *,
        (stored + 0.5) / sum(stored + 0.5) OVER (PARTITION BY sport, feature) AS stored_share,
        (live + 0.5) / sum(live + 0.5) OVER (PARTITION BY sport, feature) AS live_share
    FROM bands
)
SELECT sport, feature, count(*) AS n_bands,
    sum(stored)::BIGINT AS n_stored, sum(live)::BIGINT AS n_live,
    sum((live_share - stored_share) * ln(live_share / stored_share)) AS psi,
    (n_bands - 1) * (1 / n_stored + 1 / n_live) AS psi_by_chance
FROM shares
GROUP BY sport, feature
HAVING n_stored > 0 AND n_live > 0
