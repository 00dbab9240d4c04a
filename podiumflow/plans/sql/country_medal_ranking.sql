SELECT *, (n_gold + n_silver + n_bronze) / n_starts AS medal_rate,
    rank() OVER (
        PARTITION BY held_year, sport ORDER BY n_gold DESC, n_silver DESC, n_bronze DESC
    )::INT AS standing
FROM (
    SELECT year(timezone('UTC', held_at))::INT AS held_year, sport, country_noc,
        count(*) AS n_starts,
        count(*) FILTER (medal = 'gold') AS n_gold,
        count(*) FILTER (medal = 'silver') AS n_silver,
        count(*) FILTER (medal = 'bronze') AS n_bronze
    FROM silver_results
    WHERE held_at IS NOT NULL AND sport IS NOT NULL AND country_noc IS NOT NULL
    GROUP BY ALL
)
