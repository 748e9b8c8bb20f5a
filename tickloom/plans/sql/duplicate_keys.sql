SELECT feed, symbol, event_time, count(*) AS copies, count(DISTINCT batch_id) AS batch_count,
       min(seq) AS kept_seq,
       count(DISTINCT [price, open_price, high_price, low_price, volume]) > 1 AS values_differ
FROM ticks GROUP BY feed, symbol, event_time HAVING count(*) > 1
