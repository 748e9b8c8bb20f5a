SELECT seq, symbol, event_time, price, open_price, high_price, low_price,
       strftime(event_time, '%Y_%m') AS part_key
FROM prices
