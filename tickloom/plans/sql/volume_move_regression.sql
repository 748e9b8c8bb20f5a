SELECT symbol, count(*) AS pair_count, regr_intercept(volume, move) AS intercept,
       regr_slope(volume, move) AS slope,
       if(min(volume) < max(volume), regr_r2(volume, move), NULL) AS r_squared
FROM (SELECT *, abs(price - open_price) / open_price AS move FROM trades WHERE open_price > 0)
GROUP BY symbol HAVING count(*) >= 10 AND min(move) < max(move)
