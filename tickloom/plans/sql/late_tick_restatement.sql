SELECT seq, symbol, event_time, batch_id, max(batch_id) OVER frame AS settled_batch_id,
       avg(price) OVER frame AS price_moving_avg
FROM prices
WINDOW frame AS (PARTITION BY symbol ORDER BY event_time, seq ROWS 4 PRECEDING)
QUALIFY settled_batch_id > batch_id
