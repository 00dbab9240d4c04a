SELECT *
FROM silver_results
