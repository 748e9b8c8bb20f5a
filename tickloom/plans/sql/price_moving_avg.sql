SELECT seq, symbol, event_time, price, history_avg AS price_moving_avg FROM averaged_prices
