WITH moves AS (
    SELECT symbol, event_time::DATE AS trade_date,
           ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY event_time)) AS move
    FROM first_prices WHERE price > 0
)
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(move * move)) AS realized_volatility,
       max(abs(move)) AS largest_move
FROM moves WHERE move IS NOT NULL GROUP BY ALL
