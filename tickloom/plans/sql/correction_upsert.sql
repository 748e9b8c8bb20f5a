SELECT symbol, event_time, seq, batch_id, price, open_price, high_price, low_price,
       count(*) OVER (PARTITION BY symbol, event_time) AS version_count,
       first_value(price) OVER versions AS first_price
FROM prices
WINDOW versions AS (PARTITION BY symbol, event_time ORDER BY batch_id, seq)
QUALIFY row_number() OVER versions = version_count
