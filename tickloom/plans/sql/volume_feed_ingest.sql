SELECT partition_id, msg_offset, symbol, event_time, run_start, volume, trading_volume_moving_avg
FROM wire_ticks WHERE topic = 'stock_volumes'
