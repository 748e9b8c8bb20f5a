SELECT topic, partition_id, count(*) AS message_count, count(object) AS decoded_count,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
       max(msg_offset) FILTER (object IS NOT NULL) + 1 AS next_offset
FROM texts GROUP BY topic, partition_id
