-- What a compacted price table must hold, whatever its number of files.
SELECT strftime(event_time, '%Y_%m_%d') AS part_key,
       count(DISTINCT hour(event_time)) AS hours_merged, count(*) AS row_count,
       count(DISTINCT symbol) AS symbol_count, sum(price) AS price_sum
FROM prices GROUP BY ALL
