SELECT *
FROM landed_gold
