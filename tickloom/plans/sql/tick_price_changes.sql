SELECT seq, symbol, event_time, price,
       coalesce(lag(price) OVER (PARTITION BY symbol ORDER BY event_time, seq), price)
           AS previous_price,
       abs(price - previous_price) AS tick_change,
       tick_change / nullif(previous_price, 0) AS tick_change_share,
       abs(price - open_price) AS open_change,
       open_change / nullif(open_price, 0) AS open_change_share
FROM prices WHERE price IS NOT NULL
