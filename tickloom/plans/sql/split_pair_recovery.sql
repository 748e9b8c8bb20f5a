SELECT symbol, event_time, price, volume, price / nullif(volume, 0) AS price_volume_ratio,
       p.batch_id AS price_batch_id, v.batch_id AS volume_batch_id
FROM first_prices p JOIN first_volumes v USING (symbol, event_time)
ANTI JOIN (
    SELECT symbol, event_time FROM prices JOIN volumes USING (batch_id, symbol, event_time)
) USING (symbol, event_time)
