WITH totals AS (
    SELECT time_bucket(INTERVAL 2 MINUTES, event_time) - back * INTERVAL 2 MINUTES AS window_start,
           symbol, sum(volume) AS total_volume, count(*) AS tick_count
    FROM (SELECT *, unnest(range(5)) AS back FROM volumes WHERE volume > 0)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY total_volume DESC, symbol)::INT
           AS leader_rank,
       symbol, total_volume, tick_count
FROM totals
QUALIFY leader_rank <= 5
