WITH quotes AS (
    SELECT * FROM prices WHERE price IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, event_time)
)
SELECT v.seq AS volume_seq, v.symbol, v.event_time, volume, p.seq AS price_seq,
       p.event_time AS price_time, price, price / nullif(volume, 0) AS price_volume_ratio
FROM volumes v ASOF LEFT JOIN quotes p ON v.symbol = p.symbol AND v.event_time >= p.event_time
