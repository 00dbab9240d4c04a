SELECT r.*, year(timezone('UTC', held_at))::INT AS held_year,
    b.sex, b.country_noc AS bio_country, b.height, b.weight
FROM silver_results r
JOIN numeric_bio b USING (athlete_id)
