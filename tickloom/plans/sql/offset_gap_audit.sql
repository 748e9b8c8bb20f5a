SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
       lag(received_at) OVER log AS before_at, received_at AS after_at
FROM feed_messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
