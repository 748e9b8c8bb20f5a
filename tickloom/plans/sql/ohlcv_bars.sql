SELECT grain, symbol, date_trunc(grain, event_time)::TIMESTAMP AS bar_start,
       first(price ORDER BY event_time) AS bar_open, max(price) AS bar_high, min(price) AS bar_low,
       last(price ORDER BY event_time) AS bar_close, sum(volume) AS total_volume,
       sum(price * volume) / sum(volume) AS vwap, count(*) AS tick_count
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM trades)
GROUP BY ALL
