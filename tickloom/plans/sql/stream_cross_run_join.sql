SELECT p.seq AS price_seq, v.seq AS volume_seq, symbol, event_time, price, volume,
       price / nullif(volume, 0) AS price_volume_ratio
FROM prices p JOIN volumes v USING (symbol, event_time)
WHERE abs(date_diff('microsecond', p.received_at, v.received_at)) <= 3600e6
