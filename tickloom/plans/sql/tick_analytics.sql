SELECT symbol, event_time, price, open_price, high_price, low_price,
       p.history_avg AS price_moving_avg, volume, v.history_avg AS trading_volume_moving_avg,
       price / nullif(volume, 0) AS price_volume_ratio
FROM averaged_prices p JOIN averaged_volumes v USING (symbol, event_time)
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY p.seq, v.seq) = 1
