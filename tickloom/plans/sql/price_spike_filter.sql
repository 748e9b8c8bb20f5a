SELECT seq, symbol, event_time, price, median(price) OVER around AS local_median,
       price / local_median - 1 AS deviation
FROM prices WHERE price > 0
WINDOW around AS (
    PARTITION BY symbol ORDER BY event_time, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
)
QUALIFY count(*) OVER around >= 3 AND abs(deviation) - 0.035 > 1e-9
