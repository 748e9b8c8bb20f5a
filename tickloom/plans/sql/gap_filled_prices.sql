WITH slots AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTES, event_time) AS slot_start, count(*) AS n,
           last(price ORDER BY event_time, seq) AS last_price, max(event_time) AS price_time
    FROM prices WHERE price > 0 GROUP BY ALL
), grid AS (
    SELECT symbol,
           unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTES)) AS slot
    FROM slots GROUP BY symbol, slot_start::DATE
)
SELECT g.symbol, slot AS slot_start, if(slot = s.slot_start, n, 0) AS tick_count, last_price,
       price_time
FROM grid g ASOF JOIN slots s ON g.symbol = s.symbol AND g.slot >= s.slot_start
