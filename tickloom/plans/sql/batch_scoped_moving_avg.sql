SELECT seq, symbol, event_time, batch_id, price, batch_avg AS price_moving_avg FROM averaged_prices
