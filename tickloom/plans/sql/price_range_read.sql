SELECT seq, symbol, event_time, price, open_price, high_price, low_price
FROM prices WHERE event_time > (SELECT max(event_time) FROM prices) - INTERVAL 24 HOURS
