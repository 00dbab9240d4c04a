SELECT msg_partition, msg_offset,
    if((doc -> 'sport')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'sport', NULL)
        AS sport,
    if((doc -> 'medal')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'medal', NULL)
        AS medal,
    if((doc -> 'sex')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'sex', NULL)
        AS sex,
    if((doc -> 'country_noc')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'country_noc', NULL)
        AS country_noc,
    if(json_type(doc, '$.avg_height') != 'VARCHAR'
            OR (doc ->> 'avg_height') SIMILAR TO 'NaN|-?Infinity',
        try_cast(doc ->> 'avg_height' AS DOUBLE), NULL) AS avg_height,
    if(json_type(doc, '$.avg_weight') != 'VARCHAR'
            OR (doc ->> 'avg_weight') SIMILAR TO 'NaN|-?Infinity',
        try_cast(doc ->> 'avg_weight' AS DOUBLE), NULL) AS avg_weight,
    if((doc ->> 'timestamp') LIKE '____-__-__T%',
        try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ), NULL) AS timestamp
FROM (
    SELECT *, if(json_valid(decode(msg_value)), decode(msg_value), NULL) AS doc
    FROM feature_messages
)
