SELECT athlete_id, sex, measure, measured_value,
    quantile_disc(if(isfinite(measured_value), measured_value, NULL), 0.5)
        OVER (PARTITION BY sex, measure) AS median_value
FROM numeric_bio UNPIVOT (measured_value FOR measure IN (height, weight))
QUALIFY NOT isfinite(measured_value)
    OR measured_value < median_value / 2
    OR measured_value > median_value * 2
