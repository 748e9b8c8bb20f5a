SELECT hour_start, count(*) FILTER (close > previous_close) AS advancers,
       count(*) FILTER (close < previous_close) AS decliners,
       count(*) FILTER (close = previous_close) AS unchanged,
       100 * exp(sum(avg(hour_return)) OVER (ORDER BY hour_start)) AS index_level
FROM hourly_returns JOIN listings USING (symbol)
GROUP BY hour_start
