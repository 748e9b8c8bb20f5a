SELECT seq, symbol, event_time, price, max(price) OVER history AS running_high,
       min(price) OVER history AS running_low
FROM prices
WINDOW history AS (PARTITION BY symbol ORDER BY event_time, seq)
