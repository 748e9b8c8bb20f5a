WITH compared AS (
    SELECT symbol, event_time::DATE AS trade_date,
           high_price < max(greatest(high_price, price)) OVER earlier
               OR low_price > min(least(low_price, price)) OVER earlier AS narrowed,
           open_price <> first_value(open_price IGNORE NULLS) OVER that_day AS open_changed
    FROM prices
    WINDOW that_day AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time, seq),
           earlier AS (PARTITION BY symbol ORDER BY event_time, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trade_date, count(*) AS tick_count,
       count(*) FILTER (narrowed) AS narrowed_ticks, count(*) FILTER (open_changed) AS changed_opens
FROM compared GROUP BY ALL
