SELECT symbol, date_trunc('minute', event_time) AS bar_start,
       first(price ORDER BY event_time, seq) AS bar_open, max(price) AS bar_high,
       min(price) AS bar_low, last(price ORDER BY event_time, seq) AS bar_close,
       count(*) AS tick_count
FROM prices WHERE price > 0 GROUP BY ALL
