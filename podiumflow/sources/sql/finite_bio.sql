SELECT * REPLACE (
    if(isfinite(height), height, NULL) AS height, if(isfinite(weight), weight, NULL) AS weight)
FROM numeric_bio
