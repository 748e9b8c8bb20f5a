WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS n
    FROM prices WHERE price > 0
), walk AS (
    SELECT symbol, n, true AS rising, seq AS candidate, price AS level, NULL::BIGINT AS confirmed
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT symbol, n, rising <> reverses, if(extends OR reverses, seq, candidate),
           if(extends OR reverses, price, level), if(reverses, candidate, NULL)
    FROM (
        SELECT t.symbol, t.n, t.seq, t.price, rising, candidate, level,
               if(rising, price > level, price < level) AS extends,
               if(rising, price < level * 0.99::DOUBLE, price > level * 1.01::DOUBLE) AS reverses
        FROM walk w JOIN numbered t ON t.symbol = w.symbol AND t.n = w.n + 1
    )
)
SELECT t.seq, t.symbol, t.event_time, t.price, if(rising, 'trough', 'peak') AS swing,
       candidate AS confirmed_seq
FROM walk w JOIN numbered t ON t.seq = w.confirmed
