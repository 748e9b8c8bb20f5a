WITH commits AS (
    SELECT group_id, topic, partition_id, committed_at, max(next_offset) AS next_offset
    FROM offset_commits GROUP BY ALL
), ends AS (
    SELECT *, (
        SELECT max(msg_offset) + 1 FROM feed_messages m
        WHERE m.topic = c.topic AND m.partition_id = c.partition_id
          AND m.received_at <= c.committed_at
    ) AS end_offset
    FROM commits c
)
SELECT *, greatest(coalesce(end_offset - next_offset, 0), 0) AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER history, false) AS rewound
FROM ends
WINDOW history AS (PARTITION BY group_id, topic, partition_id ORDER BY committed_at)
