SELECT * EXCLUDE (won),
    count(*) OVER earlier_years AS n_prior,
    avg(height) OVER earlier_years AS prior_height,
    avg(weight) OVER earlier_years AS prior_weight,
    won
FROM examples
WINDOW earlier_years AS (
    PARTITION BY sport, sex, country_noc ORDER BY held_year
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
