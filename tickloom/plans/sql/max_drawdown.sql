WITH falls AS (
    SELECT symbol, event_time, price, row_number() OVER history AS n,
           max(price) OVER history AS high, 1 - price / high AS drawdown
    FROM prices WHERE price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY event_time, seq)
), troughs AS (
    SELECT * FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, n) = 1
)
SELECT symbol, coalesce(t.drawdown, 0) AS max_drawdown,
       min(f.event_time) FILTER (f.price = t.high) AS peak_time, t.high AS peak_price,
       t.event_time AS trough_time, t.price AS trough_price,
       min(f.event_time) FILTER (f.n > t.n AND f.price >= t.high) AS recovery_time
FROM falls f LEFT JOIN troughs t USING (symbol)
GROUP BY symbol, t.drawdown, t.high, t.event_time, t.price
