SELECT *
FROM merged_athletes
