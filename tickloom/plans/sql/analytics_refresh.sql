SELECT symbol, event_time, run_start, p.price, p.open_price, p.high_price, p.low_price,
       p.price_moving_avg, v.volume, v.trading_volume_moving_avg,
       p.price / nullif(v.volume, 0) AS price_volume_ratio
FROM wire_ticks p JOIN wire_ticks v USING (run_start, symbol, event_time)
WHERE p.topic = 'stock_prices' AND v.topic = 'stock_volumes'
QUALIFY row_number() OVER (
    PARTITION BY symbol, event_time
    ORDER BY run_start, p.partition_id, p.msg_offset, v.partition_id, v.msg_offset
) = 1
