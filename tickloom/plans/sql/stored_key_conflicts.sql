SELECT p.seq AS price_seq, v.seq AS volume_seq, symbol, event_time, batch_id,
       if(batch_id > min(batch_id) OVER candidates, 'already_stored', 'repeated_in_batch')
           AS conflict_kind
FROM prices p JOIN volumes v USING (batch_id, symbol, event_time)
WINDOW candidates AS (PARTITION BY symbol, event_time ORDER BY batch_id, p.seq, v.seq)
QUALIFY row_number() OVER candidates > 1
