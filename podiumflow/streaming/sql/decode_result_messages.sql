SELECT msg_partition, msg_offset, decode(msg_key) AS result_key, athlete_id, sport, medal, timestamp
FROM decoded_results
