-- Every column but the calculation time.
SELECT sport, medal, sex, country_noc, avg_height, avg_weight
FROM landed_gold
