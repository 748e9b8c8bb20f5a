WITH exact AS (
    SELECT symbol, event_time, base_volume, price,
           coalesce(lag(price) OVER history, price) AS open_price,
           max(price) OVER history AS high_price, min(price) OVER history AS low_price
    FROM (SELECT DISTINCT * FROM source_ticks)
    WHERE event_time IS NOT NULL AND length(symbol) <= 6 AND isfinite(price) AND price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), quotes AS (
    -- Printing works on the exact binary value, with ties going to the even digit.
    SELECT symbol, event_time, base_volume, printf('%.2f', price)::DOUBLE AS price,
           printf('%.2f', open_price)::DOUBLE AS open_price,
           printf('%.2f', high_price)::DOUBLE AS high_price,
           printf('%.2f', low_price)::DOUBLE AS low_price
    FROM exact
)
SELECT 'stock_prices' AS topic, * EXCLUDE (base_volume) FROM quotes
UNION ALL BY NAME
SELECT 'stock_volumes' AS topic, symbol, event_time,
       trunc(base_volume * (1 + abs(price - open_price) / nullif(open_price, 0) * 10))::BIGINT
           AS volume
FROM quotes
