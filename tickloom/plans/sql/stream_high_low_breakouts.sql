WITH compared AS (
    SELECT *, max(price) OVER earlier AS high, min(price) OVER earlier AS low
    FROM prices WHERE price > 0
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY received_at, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, symbol, event_time, price, if(price > high, 'high', 'low') AS breakout,
       if(price > high, high, low) AS previous_extreme
FROM compared WHERE price > high OR price < low
