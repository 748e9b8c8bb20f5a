WITH per_key AS (
    SELECT symbol, event_time, list(batch_id) FILTER (feed = 'price') AS priced,
           list(batch_id) FILTER (feed = 'volume') AS traded
    FROM ticks GROUP BY ALL
)
SELECT symbol, event_time::DATE AS trade_date,
       count(*) FILTER (list_has_any(priced, traded)) AS paired_keys,
       count(*) FILTER (NOT list_has_any(priced, traded)) AS split_keys,
       count(*) FILTER (traded IS NULL) AS price_only_keys,
       count(*) FILTER (priced IS NULL) AS volume_only_keys
FROM per_key GROUP BY ALL
