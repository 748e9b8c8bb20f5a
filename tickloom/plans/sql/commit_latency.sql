WITH waits AS (
    SELECT group_id, topic, received_at, date_diff('microsecond', received_at, (
        SELECT min(committed_at) FROM offset_commits c
        WHERE c.group_id = s.group_id AND c.topic = m.topic AND c.partition_id = m.partition_id
          AND c.next_offset > m.msg_offset
    )) / 1e6 AS wait
    FROM feed_messages m JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) s USING (topic)
)
SELECT group_id, topic, date_trunc('hour', received_at) AS received_hour, count(*) AS message_count,
       count(*) - count(wait) AS uncommitted_count, avg(wait) AS mean_wait_seconds,
       max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
