WITH weighted AS (
    SELECT symbol, event_time::DATE AS trade_date, price,
           coalesce(date_diff('microsecond', event_time, lead(event_time) OVER same_day), 0)
               AS stood
    FROM prices WHERE price > 0
    WINDOW same_day AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time, seq)
)
SELECT symbol, trade_date, count(*) AS tick_count, sum(stood) / 1e6 AS covered_seconds,
       sum(price * stood) / nullif(sum(stood), 0) AS twap
FROM weighted GROUP BY ALL
