SELECT symbol, event_time, price, volume, sum(volume) OVER so_far AS day_volume,
       sum(price * volume) OVER so_far / day_volume AS day_vwap
FROM trades
WINDOW so_far AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time)
