WITH cells AS (
    SELECT 'athlete_bio' AS table_name, column_name, raw_value
    FROM athlete_bio UNPIVOT (raw_value FOR column_name IN (sex, country_noc))
    UNION ALL
    SELECT 'athlete_event_results', column_name, raw_value
    FROM athlete_event_results UNPIVOT (raw_value FOR column_name IN (sport, medal, country_noc))
),
spellings AS (
    SELECT *,
        trim(lower(raw_value), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS base_value,
        count(*) AS n_rows
    FROM cells
    GROUP BY ALL
)
SELECT *, trim(lower(raw_value), ' ') = base_value AS fixed_by_silver
FROM spellings
QUALIFY count(*) OVER (PARTITION BY table_name, column_name, base_value) > 1
