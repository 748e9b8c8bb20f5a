SELECT partition_id, msg_offset, symbol, event_time, run_start, price, open_price, high_price,
       low_price, price_moving_avg, strftime(event_time, '%Y_%m_%d_%H') AS part_key
FROM wire_ticks WHERE topic = 'stock_prices'
