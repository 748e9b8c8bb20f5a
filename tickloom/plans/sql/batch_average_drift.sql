SELECT symbol, count(*) AS priced_ticks, count(*) FILTER (drift > 0) AS drifted_ticks,
       avg(drift) AS mean_drift, max(drift) AS max_drift
FROM (
    SELECT symbol, abs(history_avg - batch_avg) AS distance,
           if(distance < 1e-6, 0, distance) AS drift
    FROM averaged_prices WHERE price IS NOT NULL
)
GROUP BY symbol
