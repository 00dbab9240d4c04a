SELECT athlete_id, measure, written,
    CASE regexp_replace(written, '[0-9]+(\.[0-9]+)?', 'N', 'g')
        WHEN 'N-N' THEN 'range'
        WHEN 'N, N' THEN 'pair'
        WHEN if(measure = 'height', 'Ncm', 'Nkg') THEN 'unit'
        WHEN if(measure = 'height', 'N cm', 'N kg') THEN 'unit'
    END AS form,
    list_avg(regexp_extract_all(written, '[0-9]+(\.[0-9]+)?')::DOUBLE[]) AS recovered
FROM silver_bio UNPIVOT (written FOR measure IN (height, weight))
WHERE form IS NOT NULL
