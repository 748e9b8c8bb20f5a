WITH moves AS (
    SELECT seq, symbol, event_time, price, row_number() OVER history AS n,
           nullif(sign(price - lag(price) OVER history), 0)::INT AS move
    FROM prices WHERE price IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY event_time, seq)
), directions AS (
    SELECT *, coalesce(last_value(move IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY n), 1)
               AS trend_direction
    FROM moves
), flips AS (
    SELECT *, trend_direction <> lag(trend_direction) OVER (PARTITION BY symbol ORDER BY n) AS flip
    FROM directions
), runs AS (
    SELECT *, count(*) FILTER (flip) OVER (PARTITION BY symbol ORDER BY n) AS run_no FROM flips
)
SELECT seq, symbol, event_time, price, trend_direction, run_no,
       row_number() OVER (PARTITION BY symbol, run_no ORDER BY n) - 1 AS trend_duration
FROM runs
