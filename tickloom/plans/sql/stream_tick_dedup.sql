SELECT symbol, event_time, seq, volume, received_at FROM volumes
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY received_at, seq) = 1
