SELECT seq, row_number() OVER (ORDER BY event_time NULLS LAST, seq) AS tape_position, symbol,
       event_time, if(isfinite(price), price, NULL) AS price
FROM price_ticks
