SELECT CASE grouping(symbol, trade_date) WHEN 0 THEN 'symbol_day' WHEN 1 THEN 'symbol'
            WHEN 2 THEN 'day' ELSE 'total'
       END AS rollup_level,
       symbol, trade_date, count(*) AS tick_count, sum(volume) AS total_volume,
       sum(price * volume) AS turnover, avg(price / volume) AS mean_ratio
FROM (SELECT *, event_time::DATE AS trade_date FROM trades)
GROUP BY CUBE (symbol, trade_date) HAVING count(*) > 0
