WITH RECURSIVE passes AS (
    SELECT symbol, 0 AS pass, list(volume) AS kept FROM volumes WHERE volume > 0 GROUP BY symbol
    UNION ALL
    SELECT symbol, pass + 1,
           list_filter(kept, lambda size: abs(size - mean) - 3 * deviation <= 1e-6) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) - 3 * deviation > 1e-6
)
SELECT symbol, len(kept) AS kept_count,
       max(len(kept)) OVER (PARTITION BY symbol) - len(kept) AS dropped_count, pass AS clip_rounds,
       list_avg(kept) AS baseline_mean, list_stddev_pop(kept) AS baseline_stddev
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY symbol)
