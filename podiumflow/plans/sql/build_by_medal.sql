SELECT sport, sex,
    count(*) FILTER (outcome = 'gold') AS gold_rows,
    avg(height) FILTER (outcome = 'gold') AS gold_height,
    avg(weight) FILTER (outcome = 'gold') AS gold_weight,
    count(*) FILTER (outcome = 'silver') AS silver_rows,
    avg(height) FILTER (outcome = 'silver') AS silver_height,
    avg(weight) FILTER (outcome = 'silver') AS silver_weight,
    count(*) FILTER (outcome = 'bronze') AS bronze_rows,
    avg(height) FILTER (outcome = 'bronze') AS bronze_height,
    avg(weight) FILTER (outcome = 'bronze') AS bronze_weight,
    count(*) FILTER (outcome = 'other') AS other_rows,
    avg(height) FILTER (outcome = 'other') AS other_height,
    avg(weight) FILTER (outcome = 'other') AS other_weight
FROM (
    SELECT *, if(medal IN ('gold', 'silver', 'bronze'), medal, 'other') AS outcome
    FROM finite_rows
    WHERE height IS NOT NULL AND weight IS NOT NULL
)
GROUP BY ALL
