SELECT topic, partition_id, msg_offset, symbol, event_time, price, open_price, high_price,
       low_price, volume
FROM wire_ticks
