SELECT topic, partition_id, msg_offset, received_at, reason, octet_length(payload) AS payload_bytes
FROM classified_messages WHERE reason IS NOT NULL
