SELECT seq, symbol, event_time, volume, avg(volume) OVER earlier AS prior_avg,
       volume / prior_avg AS spike_factor
FROM first_volumes WHERE volume > 0
WINDOW earlier AS (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 5 AND 5 * volume > 3 * sum(volume) OVER earlier
