SELECT symbol,
       lag(event_time) OVER (PARTITION BY symbol, event_time::DATE ORDER BY event_time)
           AS silence_start,
       event_time AS silence_end,
       date_diff('microsecond', silence_start, event_time) / 1e6 AS silence_seconds
FROM prices WHERE price IS NOT NULL
QUALIFY silence_seconds > 1800
