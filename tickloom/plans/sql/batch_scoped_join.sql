SELECT batch_id, p.seq AS price_seq, v.seq AS volume_seq, symbol, event_time, price, open_price,
       high_price, low_price, volume, price / nullif(volume, 0) AS price_volume_ratio
FROM prices p JOIN volumes v USING (batch_id, symbol, event_time)
