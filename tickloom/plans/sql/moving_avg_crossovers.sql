WITH averaged AS (
    SELECT seq, symbol, event_time, price, avg(price) OVER (history ROWS 4 PRECEDING) AS short_avg,
           avg(price) OVER (history ROWS 19 PRECEDING) AS long_avg
    FROM prices WHERE price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY event_time, seq)
    QUALIFY row_number() OVER history >= 20
)
SELECT *, if(short_avg > long_avg, 'up', 'down') AS crossing
FROM averaged WHERE abs(short_avg - long_avg) > 1e-9 * long_avg
QUALIFY crossing <> lag(crossing) OVER (PARTITION BY symbol ORDER BY event_time, seq)
