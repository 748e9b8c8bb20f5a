WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS n
    FROM prices WHERE price > 0
), levels AS (
    SELECT symbol, n, price AS price_ema FROM numbered WHERE n = 1
    UNION ALL
    SELECT t.symbol, t.n, t.price / 3 + l.price_ema * 2 / 3
    FROM levels l JOIN numbered t ON t.symbol = l.symbol AND t.n = l.n + 1
)
SELECT seq, symbol, event_time, price, price_ema FROM numbered JOIN levels USING (symbol, n)
