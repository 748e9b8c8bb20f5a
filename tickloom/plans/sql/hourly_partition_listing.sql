SELECT strftime(event_time, 'stock_prices_%Y_%m_%d_%H') AS partition_name,
       date_trunc('hour', event_time) AS range_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS range_end,
       count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM prices GROUP BY ALL
