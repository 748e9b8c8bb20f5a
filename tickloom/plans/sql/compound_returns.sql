SELECT return_id, symbol, event_time,
       base_price * product(1 + if(isfinite(tick_return), tick_return, 0))
           OVER (PARTITION BY symbol ORDER BY event_time, return_id) AS compounded_price
FROM tick_returns JOIN listings USING (symbol)
WHERE event_time IS NOT NULL
