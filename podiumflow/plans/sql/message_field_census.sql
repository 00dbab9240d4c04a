WITH documents AS (
    SELECT topic, arrived_at, if(json_valid(decode(msg_value)), decode(msg_value), NULL) AS doc
    FROM (
        SELECT 'result_messages' AS topic, * FROM result_messages
        UNION ALL BY NAME
        SELECT 'feature_messages' AS topic, * FROM feature_messages
    )
),
members AS (
    SELECT topic, arrived_at, field,
        CASE json_type(doc, '/' || field)
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number'
            WHEN 'VARCHAR' THEN 'text'
            ELSE lower(json_type(doc, '/' || field))
        END AS json_type
    FROM (
        SELECT *, unnest(json_keys(doc)) AS field FROM documents WHERE json_type(doc) = 'OBJECT'
    )
),
declared AS (
    SELECT topic, unnest(names) AS name, written_as
    FROM (VALUES
        ('result_messages', ['result_id', 'contest_id', 'athlete_id', 'place'], ['integer']),
        ('result_messages', ['sport', 'event_name', 'medal', 'country_noc', 'timestamp'], ['text']),
        ('feature_messages', ['sport', 'medal', 'sex', 'country_noc', 'timestamp'], ['text']),
        ('feature_messages', ['avg_height', 'avg_weight'], ['integer', 'number'])
    ) AS schemas (topic, names, written_as)
)
SELECT members.topic, field, json_type, count(*) AS n_messages,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    CASE
        WHEN name IS NULL THEN 'surplus'
        WHEN name != field THEN 'wrong_case'
        WHEN json_type = 'null' OR list_contains(written_as, json_type) THEN 'declared'
        ELSE 'mistyped'
    END AS status
FROM members
LEFT JOIN declared ON members.topic = declared.topic AND lower(field) = name
GROUP BY ALL
