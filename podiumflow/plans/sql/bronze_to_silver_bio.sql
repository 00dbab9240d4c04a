SELECT *
FROM silver_bio
