SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, msg_partition,
    count(*) AS n_messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM result_messages
GROUP BY ALL
