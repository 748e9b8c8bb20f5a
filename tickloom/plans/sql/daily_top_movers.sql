WITH days AS (
    SELECT symbol, event_time::DATE AS trade_date,
           first(price ORDER BY event_time, seq) AS first_price,
           last(price ORDER BY event_time, seq) AS last_price,
           last_price / first_price - 1 AS day_return
    FROM prices WHERE price > 0 GROUP BY symbol, trade_date
)
SELECT trade_date, if(day_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY trade_date, day_return > 0 ORDER BY abs(round(day_return, 9)) DESC, symbol
       )::INT AS mover_rank,
       symbol, first_price, last_price, day_return
FROM days WHERE day_return <> 0
QUALIFY mover_rank <= 10
