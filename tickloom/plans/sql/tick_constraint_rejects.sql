SELECT *, CASE WHEN symbol IS NULL THEN 'missing_symbol'
               WHEN length(symbol) > 6 THEN 'symbol_too_long'
               WHEN event_time IS NULL THEN 'missing_time'
          END AS reject_reason
FROM (
    SELECT 'price' AS feed, seq, symbol, event_time FROM price_ticks
    UNION ALL
    SELECT 'volume', seq, symbol, event_time FROM volume_ticks
)
WHERE reject_reason IS NOT NULL
