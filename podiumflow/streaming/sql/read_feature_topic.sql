SELECT * EXCLUDE (msg_partition, msg_offset)
FROM decoded_features
