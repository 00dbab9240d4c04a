SELECT msg_partition, msg_offset
FROM result_messages
QUALIFY msg_key IS NULL OR row_number() OVER (
    PARTITION BY msg_key ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1
