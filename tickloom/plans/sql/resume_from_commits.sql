WITH positions AS (
    SELECT group_id, topic, partition_id,
           last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM offset_commits GROUP BY ALL
)
SELECT group_id, topic, partition_id, msg_offset, received_at,
       octet_length(payload) AS payload_bytes
FROM feed_messages
JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
