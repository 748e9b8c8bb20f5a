SELECT seq, symbol, event_time, count(price) OVER frame AS window_prices,
       avg(price) OVER frame AS window_avg
FROM prices
WINDOW frame AS (PARTITION BY symbol ORDER BY event_time RANGE INTERVAL 5 MINUTES PRECEDING)
