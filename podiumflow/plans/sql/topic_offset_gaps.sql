SELECT topic, msg_partition,
    lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) + 1
        AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS n_missing,
    arrived_at AS resumed_at
FROM (
    SELECT 'result_messages' AS topic, * FROM result_messages
    UNION ALL BY NAME
    SELECT 'feature_messages' AS topic, * FROM feature_messages
)
QUALIFY n_missing > 0
