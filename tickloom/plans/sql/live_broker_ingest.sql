WITH batched AS (
    SELECT topic, symbol, event_time, received_at,
           time_bucket(INTERVAL 5 SECONDS, received_at) AS opened,
           (row_number() OVER (
               PARTITION BY topic, opened ORDER BY received_at, partition_id, msg_offset
           ) - 1) // 10000 AS batch_no
    FROM classified_messages
    WHERE reason IS NULL OR reason IN ('bad_measure', 'bad_symbol', 'bad_timestamp')
    QUALIFY reason IS NULL
), pairs AS (
    SELECT opened, batch_no FROM batched
    GROUP BY opened, batch_no, symbol, event_time HAVING count(DISTINCT topic) = 2
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY opened, batch_no) = 1
)
SELECT opened AS run_start, batch_no, count(*) FILTER (topic = 'stock_prices') AS price_rows,
       count(*) FILTER (topic = 'stock_volumes') AS volume_rows,
       max(received_at) AS last_received_at, coalesce(max(stored), 0) AS analytics_rows
FROM batched
LEFT JOIN (SELECT opened, batch_no, count(*) AS stored FROM pairs GROUP BY ALL)
    USING (opened, batch_no)
GROUP BY opened, batch_no
