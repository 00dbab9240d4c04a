WITH athlete_values AS (
    SELECT sport, medal, sex, country_noc, 'height' AS measure, avg(height) AS value
    FROM finite_rows
    WHERE height BETWEEN 100 AND 250
    GROUP BY sport, medal, sex, country_noc, athlete_id
    UNION ALL
    SELECT sport, medal, sex, country_noc, 'weight', avg(weight)
    FROM finite_rows
    WHERE weight BETWEEN 25 AND 250
    GROUP BY sport, medal, sex, country_noc, athlete_id
),
moments AS (
    SELECT sport, medal, sex, country_noc, measure,
        count(*) AS n_athletes, avg(value) AS own_mean, var_pop(value) AS variance,
        count(*) OVER peers AS n_groups,
        sum(count(*)) OVER peers AS total,
        sum(sum(value)) OVER peers / sum(count(*)) OVER peers AS peer_mean
    FROM athlete_values
    GROUP BY sport, medal, sex, country_noc, measure
    WINDOW peers AS (PARTITION BY sport, sex, measure)
),
variances AS (
    SELECT *,
        sum(n_athletes * variance) OVER peers / nullif(total - n_groups, 0) + 1 / 12
            AS within_groups,
        sum(n_athletes * pow(own_mean - peer_mean, 2)) OVER peers AS spread,
        nullif(total - sum(n_athletes * n_athletes) OVER peers / total, 0) AS divisor
    FROM moments
    WINDOW peers AS (PARTITION BY sport, sex, measure)
)
SELECT sport, medal, sex, country_noc, measure, n_athletes, own_mean, peer_mean,
    if(between_groups > 0, n_athletes / (n_athletes + within_groups / between_groups), 0)
        AS credibility,
    credibility * own_mean + (1 - credibility) * peer_mean AS shrunk_mean
FROM (
    SELECT *, (spread - (n_groups - 1) * within_groups) / divisor AS between_groups FROM variances
)
