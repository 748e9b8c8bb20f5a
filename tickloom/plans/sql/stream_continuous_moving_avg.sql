SELECT seq, symbol, event_time, batch_id, price,
       avg(price) OVER (PARTITION BY symbol ORDER BY batch_id, event_time, seq ROWS 4 PRECEDING)
           AS price_moving_avg
FROM prices
