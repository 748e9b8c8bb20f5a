SELECT symbol, event_time, batch_id, price, open_price, high_price, low_price,
       p.batch_avg AS price_moving_avg, volume, v.batch_avg AS trading_volume_moving_avg,
       price / nullif(volume, 0) AS price_volume_ratio
FROM averaged_prices p JOIN averaged_volumes v USING (batch_id, symbol, event_time)
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY batch_id, p.seq, v.seq) = 1
