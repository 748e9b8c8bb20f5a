SELECT if(feed = 'price', 'stock_prices', 'stock_volumes') AS topic, symbol, event_time, price,
       open_price, high_price, low_price, volume
FROM ticks
