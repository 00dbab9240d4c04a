WITH entries AS (
    SELECT msg_partition, msg_offset, athlete_id, trim(lower(sport), ' ') AS sport, sex,
        coalesce(trim(lower(country_noc), ' '), home_country) AS country_noc
    FROM decoded_results
    JOIN (
        SELECT athlete_id, max(sex) AS sex, max(country_noc) AS home_country
        FROM finite_bio
        WHERE height IS NOT NULL AND weight IS NOT NULL
        GROUP BY athlete_id
    ) USING (athlete_id)
    WHERE sport IS NOT NULL
),
means AS (
    SELECT (8 * grouping(sport) + 4 + 2 * grouping(sex) + grouping(country_noc))::INT AS left_out,
        sport, sex, country_noc,
        count(*) AS n_rows, avg(height) AS avg_height, avg(weight) AS avg_weight
    FROM finite_rows
    GROUP BY ROLLUP (sport, sex, country_noc)
    HAVING count(*) >= 30 AND count(height) > 0 AND count(weight) > 0
)
SELECT e.*, left_out, n_rows, avg_height, avg_weight
FROM entries e
LEFT JOIN means m
    ON (left_out & 8 > 0 OR m.sport IS NOT DISTINCT FROM e.sport)
    AND (left_out & 2 > 0 OR m.sex IS NOT DISTINCT FROM e.sex)
    AND (left_out & 1 > 0 OR m.country_noc IS NOT DISTINCT FROM e.country_noc)
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY left_out) = 1
