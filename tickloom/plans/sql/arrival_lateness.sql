WITH timed AS (
    SELECT feed, event_time, date_diff('microsecond', event_time, received_at) / 1e6 AS delay,
           max(event_time) OVER (
               PARTITION BY feed, symbol ORDER BY batch_id
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM ticks
)
SELECT feed, date_trunc('hour', event_time) AS hour_start, count(*) AS tick_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 120) AS late_count,
       count(*) FILTER (newest_before > event_time) AS out_of_order_count,
       max(delay) AS max_delay_seconds
FROM timed GROUP BY ALL
