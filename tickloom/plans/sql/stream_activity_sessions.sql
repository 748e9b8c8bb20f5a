WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time)
               + INTERVAL 5 MINUTES AS opens
    FROM volumes
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no
    FROM marked
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS tick_count, sum(volume) AS total_volume
FROM numbered GROUP BY symbol, session_no
