SELECT batch_id,
       (SELECT count(*) FROM prices t WHERE t.batch_id = b.batch_id) AS price_rows,
       (SELECT count(*) FROM volumes t WHERE t.batch_id = b.batch_id) AS volume_rows,
       consumed - (SELECT count(*) FROM ticks t WHERE t.batch_id = b.batch_id) AS rejected_rows,
       (
           SELECT count(*) FROM prices t JOIN volumes USING (batch_id, symbol, event_time)
           WHERE t.batch_id = b.batch_id
       ) AS joined_rows,
       (
           SELECT count(DISTINCT date_trunc('hour', event_time)) FROM prices t
           WHERE t.batch_id = b.batch_id
       ) AS price_hours
FROM (
    SELECT batch_id, count(*) AS consumed
    FROM (SELECT batch_id FROM price_ticks UNION ALL SELECT batch_id FROM volume_ticks)
    GROUP BY batch_id
) b
