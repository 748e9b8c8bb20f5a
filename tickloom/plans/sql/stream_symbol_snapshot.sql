SELECT symbol, last(price ORDER BY event_time, received_at, partition_id, msg_offset) AS last_price,
       max(event_time) AS last_event_time, max(price) AS highest_price, min(price) AS lowest_price,
       count(*) AS tick_count
FROM wire_ticks WHERE price IS NOT NULL GROUP BY symbol
