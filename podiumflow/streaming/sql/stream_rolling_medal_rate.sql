SELECT DATE '1970-01-01' + 7 * week::INT AS period_start,
    trim(lower(sport), ' ') AS sport,
    trim(lower(country_noc), ' ') AS country_noc,
    count(*) AS n_starts,
    count(*) FILTER (trim(lower(medal), ' ') IN ('gold', 'silver', 'bronze')) AS n_medals,
    n_medals / n_starts AS medal_rate
FROM (
    SELECT *, floor(epoch(event_time) / (7 * 86400)) - unnest([0, 1, 2, 3]) AS week
    FROM decoded_results
    WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 86400e6
)
GROUP BY 1, 2, 3
