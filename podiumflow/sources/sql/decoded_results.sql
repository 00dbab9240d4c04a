SELECT * EXCLUDE (doc),
    coalesce(json_type(doc) = 'OBJECT', false) AS well_formed,
    if(json_type(doc, '$.result_id') LIKE '%INT', try_cast(doc ->> 'result_id' AS BIGINT), NULL)
        AS result_id,
    if(json_type(doc, '$.contest_id') LIKE '%INT', try_cast(doc ->> 'contest_id' AS BIGINT), NULL)
        AS contest_id,
    if(json_type(doc, '$.athlete_id') LIKE '%INT', try_cast(doc ->> 'athlete_id' AS BIGINT), NULL)
        AS athlete_id,
    if(json_type(doc, '$.place') LIKE '%INT', try_cast(doc ->> 'place' AS INT), NULL) AS place,
    if((doc -> 'sport')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'sport', NULL) AS sport,
    if((doc -> 'event_name')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'event_name', NULL)
        AS event_name,
    if((doc -> 'medal')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'medal', NULL) AS medal,
    if((doc -> 'country_noc')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'country_noc', NULL)
        AS country_noc,
    if((doc -> 'timestamp')::VARCHAR SIMILAR TO '".*|-?\d+', doc ->> 'timestamp', NULL)
        AS timestamp,
    if((doc ->> 'timestamp') LIKE '____-__-__T%',
        try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ), NULL) AS event_time
FROM (
    SELECT *, if(json_valid(decode(msg_value)), decode(msg_value), NULL) AS doc
    FROM result_messages
)
