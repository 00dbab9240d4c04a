SELECT athlete_id, result_id, sport, medal, r.country_noc,
    sex, b.country_noc AS bio_country_noc, height, weight
FROM silver_results r
JOIN silver_bio b USING (athlete_id)
